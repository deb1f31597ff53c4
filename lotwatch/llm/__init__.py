"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite any
existing columns of the same name and pass the rest through. Nothing else in the library depends
on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
