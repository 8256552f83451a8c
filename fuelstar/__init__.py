"""fuelstar: a Spark-native warehouse job for periodic retail fuel-price files.

The library turns raw monthly price files, a wide monthly sales sheet and a
gazetteer of place coordinates into a checked three-table star schema
(``fuel_details``, ``geo_mapping``, ``fuel_data``) and reports on it.

Layout:

* ``fuelstar.functions``  column expressions (text, numbers, dates, casts)
* ``fuelstar.sources``    table reading, HTML link extraction, CSV and workbook decoding
* ``fuelstar.operators``  DataFrame-to-DataFrame building blocks
* ``fuelstar.plans``      the pipeline stages composed from operators
* ``fuelstar.streaming``  incremental versions of the cleaning and reports
* ``fuelstar.sinks``      stored tables and CSV exports
* ``fuelstar.jobs``       runnable jobs of ``(spark, base_dir)`` over a folder of tables
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks", "jobs"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (file decoding, entity decoding) are
# shipped with the job by value, so workers need no installed copy of the
# package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
