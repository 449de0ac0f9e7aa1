"""Quillprint: Spark jobs for feature extraction and authorship attribution on product reviews."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow and NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
