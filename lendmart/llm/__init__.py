"""Operators that turn a raw text corpus into training data for language models.

Every operator takes and returns DataFrames. An output column overwrites any input column with the
same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
