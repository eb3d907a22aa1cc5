"""Film review analytics on Spark: collect reviews, label them and summarise them around release."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so this package doesn't need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
