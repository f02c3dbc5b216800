"""Text corpus preparation for language model training: filtering, deduplication, scoring and mixing.

Operators select only their documented columns and ignore all others, so extra input columns cannot collide
with internal ones. Nothing else in Doorstep imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and Arrow but do not need Doorstep installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
