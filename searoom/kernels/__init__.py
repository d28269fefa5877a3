"""NumPy kernels for the few recurrences that SQL cannot express.

Spark partitions, shuffles and sorts the data. A kernel receives either bounded-size chunks of track points, or a stream
of batches across which it keeps a small amount of per-vessel state. Kernels are pickled by value and shipped with their
tasks, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
