"""Customer-retention analytics on Apache Spark: prepare, explore, train, score and monitor."""

import sys

from pyspark import cloudpickle

from holdfast.datasets import DATASETS, SHOP, TELCO, Dataset, Field

__all__ = ["DATASETS", "SHOP", "TELCO", "Dataset", "Field"]

# Pickle by value so the few helpers that run in Python workers are serialized with each task.
# Executors need NumPy and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
