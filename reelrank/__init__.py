"""Movie ratings analytics and collaborative filtering on Spark DataFrames.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``streaming`` feed consumers, and ``plans`` the jobs that compose them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the numpy helpers by value with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
