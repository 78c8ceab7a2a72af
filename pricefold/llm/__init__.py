"""Preparation of text corpora for language-model training.

Functions that run inside Spark's Python workers are shipped by value, so the
workers need none of this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
