"""tickloom: market time-series data work on Spark.

Ingests landed price bars, pages, ticks and quotes; cleans, keys, merges and
upserts bar tables; reports quality, coverage and drift; builds features and
training windows; forecasts; and analyses order, trade, prediction and
service-metric tables — all as DataFrame and Structured Streaming jobs.
"""

import sys

from pyspark import cloudpickle

# Python workers receive this package's functions by value, so grouped-map
# and streaming jobs run without installing the package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
