"""Credit-risk feature engineering on Spark.

``functions`` and ``operators`` are schema-independent building blocks, ``sources`` reads and
writes tables, and ``plans``, ``models``, ``streaming`` and ``steps`` define the jobs built on them.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
