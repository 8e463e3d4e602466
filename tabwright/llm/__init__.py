"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, all operators follow these conventions:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Operators that add columns preserve every input row, including duplicates and rows with null
  ids. An added column replaces any input column of the same name; other columns pass through.
- Operators that filter rows return exactly the input columns.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
