"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``. Each operator's docstring
describes how it handles nulls, empty and long texts, duplicate rows and column name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
