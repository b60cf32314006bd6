"""Operators that prepare a text corpus for training language models.

All operators treat null text as empty and process text of any length without truncation. Operators
that add columns preserve the input columns, overwriting any with the same name as an output column.
An empty DataFrame produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
