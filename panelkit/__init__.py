"""panelkit: Spark jobs for player-season panel analytics.

The library turns raw, scraped statistics tables into a clean player-season
panel and builds everything downstream of it on Spark: career profiles,
autoregressive forecasts and backtests, grouped k-means with an elbow rule,
cluster reports for a dashboard, HTML table extraction, CSV round trips,
incremental upserts and streaming maintenance of the panel.

Sub-packages:

* ``functions`` - column expressions (text cleaning, number parsing, rounding).
* ``sources``   - table readers with declared schemas, HTML cell extraction,
  CSV export, run folders under the cluster's checkpoint directory.
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs; each ``run_*`` function takes
  ``(spark, root)`` where ``root`` is the folder holding the input tables.
* ``streaming`` - Structured Streaming versions of the panel jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run inside Python workers
# (Arrow UDFs, mapInPandas kernels) are pickled by value, so executors can
# run them without the package installed. Shipping the package with
# ``--py-files`` works as well.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
