"""Corpus preparation for language-model training: deduplication, extraction, scans, mixing, packing.

Every operator takes DataFrames and returns DataFrames. ``jobs`` applies each
one to a folder of tables; ``store`` holds the helpers they share.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
