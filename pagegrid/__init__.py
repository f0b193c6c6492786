"""pagegrid: web-table ingestion, cleaning and leaderboards on Spark.

Landed page fetches go in; clean, typed season tables, published CSV files
and leaderboard answers come out, for every team in one Spark plan.

The package's Python UDFs are pickled by value, so executors run them
without having the package installed.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
