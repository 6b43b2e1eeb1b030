"""Operators that turn a raw corpus into training data for a language model.

They take and return DataFrames, and ``jobs`` runs them on a directory of tables. The payout library
does not depend on this package.

Unless documented otherwise, an operator returns every input row, including duplicates, and adds its
results as new columns. These overwrite input columns of the same name; all others pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
