"""Preparing text corpora for language-model training: sharding, packing, filtering, deduplication, mixing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
