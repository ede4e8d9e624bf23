"""Reports on the observations and the index, implemented as DataFrame transformations."""
