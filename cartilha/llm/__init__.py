"""Operators that prepare a text corpus for training a language model.

Operators take and return DataFrames. Document tables have the columns ``doc_id`` and ``text``.
Row-wise operators preserve all input columns and add their own, overwriting any input columns
with the same name. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
