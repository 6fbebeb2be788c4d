"""Batch and streaming sentiment analytics for short public posts on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so its Arrow UDFs are serialised with the job. Executors then need
# numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
