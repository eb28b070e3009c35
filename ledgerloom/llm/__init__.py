"""Text corpus and embedding preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, they
preserve all input rows (including duplicates) and columns, treat null text as empty, return an empty result for
empty input, and overwrite any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs and their helpers by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
