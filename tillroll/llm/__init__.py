"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``source``, ...), web pages or conversations, and a job function taking the
session and the folder of input tables.  Task-side functions are shipped to
Python workers by value, so the workers need the third-party libraries but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
