"""Operators that prepare text, vectors and web pages as training data for language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so that the library
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
