"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``jobs`` applies
them to the ``documents`` and ``pages`` tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Python tasks carry these functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
