"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

The operators take documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty, and texts are never truncated.
- ``doc_id`` may be null or non-unique. Every input row is processed, including exact duplicate rows.
- Ties are broken by smallest ``doc_id`` (nulls last), then by row hash.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Columns added by an operator overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
