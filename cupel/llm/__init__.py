"""Operators that turn a text corpus into training data. Nothing else in Cupel imports them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need Cupel installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
