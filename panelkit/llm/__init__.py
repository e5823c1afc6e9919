"""Text preprocessing for language model training: filtering, deduplication, mixing, packing and sharding.

Documents are rows with an integer ``doc_id`` and a string ``text``. Operators that add columns preserve
all input columns, regardless of name, unless an added column overwrites one with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy and Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
