"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column; other columns are ignored or
passed through, regardless of name. Nothing else in the library depends on this package.
"""
