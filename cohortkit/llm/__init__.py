"""Operators that prepare text for training language models.

Functions that run inside Python workers are shipped with their code, so the
executors need PySpark, NumPy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
