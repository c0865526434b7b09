"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents (``doc_id``, ``text``) or pages and reads only its
documented columns, so other columns may have any name. IDs are not treated as unique keys: rows
with null or duplicate IDs are processed normally. Null text is treated as empty, and empty input
produces empty output. See each operator's docstring for details. ``queries`` applies the operators
to a directory of tables.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
