"""Operators that turn a text corpus into training data: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Its README describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need NumPy, Arrow and the other dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
