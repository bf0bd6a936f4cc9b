"""Operators that prepare a text corpus for training a language model. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
