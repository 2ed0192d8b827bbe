"""Prepare text corpora for language-model training: filtering, deduplication, mixing and packing.

Nothing else in the library imports this package. See ``README.md`` in this directory for its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
