"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, each operator takes a
DataFrame with `doc_id` (an integer) and `text`, and follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Reports drop them, and filters
  pass them through unchanged.
- Results are independent of row order and partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
