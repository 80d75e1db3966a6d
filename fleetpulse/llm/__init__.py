"""Text preparation for language model training: extraction, filtering, deduplication, tokenisation and search.

Operators take and return DataFrames; ``queries`` applies each one to its table in a corpus directory. Nothing else in
the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
