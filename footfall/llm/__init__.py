"""Text preparation for language model training: filtering, deduplication, scoring, search and formatting.

Each module implements one DataFrame operator, and ``queries`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
