"""Text corpus preparation for language model training: filter, deduplicate, decontaminate, mix and shard.

The operators take a DataFrame with the columns ``doc_id`` and ``text``. Code that runs inside tasks is
pickled by value, so executors need the third-party dependencies but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
