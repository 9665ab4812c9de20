"""Longitudinal (panel) analytics on Spark: from messy repeated measures to tables and models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need NumPy, pandas and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
