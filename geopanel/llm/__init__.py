"""Text corpus preprocessing for language model training.

Each module or subpackage implements one DataFrame operator, and ``queries`` applies them to the
corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
