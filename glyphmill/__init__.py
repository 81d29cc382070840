"""Train, run and evaluate image classifiers on Spark tables."""

import sys

from pyspark import cloudpickle

# Serialize functions by value with each task, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
