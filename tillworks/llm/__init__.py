"""Text preprocessing for LLM training: cleaning, deduplication, scoring and packing.

The operators take and return DataFrames; `jobs` applies them to the tables of an archive. Nothing
else in Tillworks depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
