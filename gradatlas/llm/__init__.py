"""Operators that prepare a text corpus for training a language model.

The rest of the library does not depend on this package. Unless documented otherwise, null text is
treated as empty, other columns pass through, and an output column overwrites any input column with
the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
