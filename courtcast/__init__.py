"""courtcast: distributed feature engineering and regression evaluation for per-player game logs.

The library turns a scraped box-score log (one row per player and game) into model-ready
features and measured predictions, entirely with Spark DataFrames and MLlib:

* ``sources``    reading the raw tables with declared schemas, writing result tables
* ``functions``  column expressions (strict date parsing, whole-number casts, missing checks)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, splits, history windows,
                 encoding, evaluation, data-quality checks)
* ``ml``         estimators: least squares, elastic net, random forest, approximate SVR
* ``plans``      end-to-end jobs over a folder of tables, each a function of (spark, base_dir)
* ``streaming``  incremental ingest and player form as Structured Streaming queries
"""

import sys

from pyspark import cloudpickle

# Python UDFs defined in this package travel to executors by value, so executors run them
# without the package being installed on every machine.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
