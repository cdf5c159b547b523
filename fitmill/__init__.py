"""Machine-learning workflows on Spark: profile, split, fit, evaluate, tune, register and score."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy and Arrow installed, but not fitmill.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
