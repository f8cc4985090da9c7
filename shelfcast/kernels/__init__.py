"""NumPy kernels that Spark tasks run on Arrow batches.

They import nothing else from the library and are pickled by value, so the package does not need
to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
