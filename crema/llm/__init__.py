"""Operators that prepare text corpora for training language models.

Functions of this package that run on executors travel with their job, so the
executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
