"""Operators that prepare text for training language models: filtering, deduplication, privacy, mixing and formatting.

Each takes a DataFrame and returns its rows with result columns added. A result column replaces an input column of the
same name, and every other column passes through. Nothing else in the library depends on this subpackage.

Task code is pickled by value, so executors need this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
