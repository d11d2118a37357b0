"""tertulia: social-post, retweet-network and message-stream analytics on Spark.

Every public job takes and returns Spark DataFrames; the heavy lifting is done
by Catalyst-planned joins, aggregations, windows and Structured Streaming.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few pandas-backed stages ship their code with each task, so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
