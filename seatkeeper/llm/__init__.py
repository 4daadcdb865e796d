"""Operators that turn raw documents into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Nulls and duplicate rows
are allowed. Extra columns may have any name without causing collisions: reports omit them, and
functions that filter or rewrite documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
