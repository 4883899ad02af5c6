"""Halocline: load, validate and analyse ocean-float profiles with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialised with their
# tasks. The package then only needs to be installed where the application is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
