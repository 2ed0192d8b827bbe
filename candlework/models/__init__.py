"""Statistical and machine learning models of daily returns per symbol.

Spark groups and partitions the data by symbol; recurrences that cannot be expressed in SQL run in NumPy on executors.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
