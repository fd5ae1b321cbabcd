"""Operators for preparing language-model training data.

The Python functions that run inside tasks are shipped to the executors by
value, so a cluster needs no install of this package on its workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
