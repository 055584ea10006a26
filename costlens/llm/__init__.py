"""Operators that prepare text and embedding corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
