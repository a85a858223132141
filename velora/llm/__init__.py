"""Operators that prepare text, vectors and web pages for training language models.

Functions of this package travel to the executors with each job, so a cluster needs no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
