"""skyfold: a Spark-native loader for feeds of nested JSON weather forecasts.

Documents are fetched and landed as files, ingested into a RAW layer (one row per
document), flattened into a FLAT layer (one text row per hour) and conformed into a
type-2 slowly changing HISTORY table in which only the latest forecast of each
location is active. Every step is a DataFrame job; the incremental stages run on
Structured Streaming with checkpoints and a retry queue for failed batches.
"""

__all__ = ["spec"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's task functions (mapInPandas bodies, pandas UDFs) to executors by
# value, so workers run them without the package being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
