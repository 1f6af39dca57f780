"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with a bigint ``doc_id`` and a ``text`` column. They read only the columns
named in their docstrings, so extra input columns never cause name collisions. Empty input produces
an empty result. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
