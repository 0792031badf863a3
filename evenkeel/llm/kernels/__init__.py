"""NumPy kernels that run inside Spark tasks, each on a few megabytes of text or on one long document.

They are pickled by value with the task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
