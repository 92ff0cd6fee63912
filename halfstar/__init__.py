"""Star-rating analytics on Spark: ingest, split, explore, fit, score, evaluate and factorize."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors need NumPy and Arrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
