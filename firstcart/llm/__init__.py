"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package; its README describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
