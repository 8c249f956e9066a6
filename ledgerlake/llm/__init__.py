"""Training data preparation for language models: filtering, deduplication, scanning and packing.

Operators take documents with `doc_id` and `text` columns, or pages with `url` and `html` columns.
Unless documented otherwise, they return every input row with result columns added, overwriting any
input columns of the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
