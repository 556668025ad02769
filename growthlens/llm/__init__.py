"""Text corpus preprocessing for language model training.

Operators take a document table with ``doc_id`` and ``text`` columns, plus ``source`` where needed,
and ignore all other columns. ``jobs`` applies them to the raw tables. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
