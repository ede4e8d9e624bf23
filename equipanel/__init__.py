"""Harmonize country indicator tables on Spark and compute an education equity index."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
