"""Hospital readmission analytics on Spark: cohorts, models, audits and explanations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that the few helpers that run inside tasks are serialized with
# them. Executors then need NumPy, pandas and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
