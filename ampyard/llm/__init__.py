"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame transformations. ``jobs`` applies them to a directory of
tables, and ``support`` contains shared utilities. Nothing else in ampyard depends on this package.
"""

from pyspark import cloudpickle

import ampyard

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(ampyard)
