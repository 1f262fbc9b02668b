"""Text corpus preparation for training: filtering, deduplication, scanning, repair, mixing, token export and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
