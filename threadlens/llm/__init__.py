"""Operators that prepare text corpora for training language models.

Documents are DataFrames with `doc_id` and `text` columns. Each operator reads only its documented input columns
and returns its own output schema, so any other input column is ignored, regardless of its name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries but not the package itself installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
