"""fundspark: mutual-fund analytics as composable Spark DataFrame functions.

Subpackages:

* ``functions`` -- column expressions (lenient parsing, text normalisation,
  rounding rules, risk statistics).
* ``sources`` -- declared raw schemas, table readers, feed payload parsing,
  CSV scans and sinks.
* ``operators`` -- DataFrame -> DataFrame operators: cleaning, time series,
  metrics, scoring, reports, data quality, investor analytics.
* ``plans`` -- end-to-end jobs that read a folder of raw tables and compose
  the operators, plus the warehouse load and dashboard export.
* ``streaming`` -- Structured Streaming jobs that keep derived tables current
  as raw lines arrive.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel to the workers with their code, so a
# cluster needs no copy of this package on its workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
