"""Machine-availability analytics on Apache Spark.

The input is a trace of intervals in which machines were up or down, as raw text logs or as a
typed feed. The README lists the jobs and reports that are built on it.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
