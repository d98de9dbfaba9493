"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise they read no other
columns, so extra columns are safe regardless of name. Null text is treated as empty, texts are always processed
in full, and empty input produces empty output. Each operator documents how it handles duplicate rows and IDs.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks call by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
