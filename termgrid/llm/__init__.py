"""Prepare a text corpus for training language models: filter, deduplicate, pack and shard it.

The operators take documents with an integer ``doc_id`` and a ``text`` column. All process the full
text, treat null text as empty and return an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
