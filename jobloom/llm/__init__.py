"""Corpus preparation for language model training: filtering, deduplication, tokenisation and sharding.

Operators take documents as rows with an integer ``doc_id`` and a ``text``. Task code is pickled
by value, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
