"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, all operators handle edge cases the same way. Ids are integers, and
rows with a null id are ignored. Rows are deduplicated by id, keeping the lexicographically greatest
text. Null text is treated as empty, and text is never truncated. Columns that an operator does not
read may have any name, and empty input yields empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
