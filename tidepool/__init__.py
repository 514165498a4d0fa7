"""tidepool: batch and streaming data jobs written as Spark DataFrame plans.

Sub-packages:

* ``sources``   - readers for tables, landed message envelopes, files, JDBC.
* ``sinks``     - table, file, database and topic writers.
* ``functions`` - column expressions (payload decoding, text, time).
* ``operators`` - DataFrame-to-DataFrame transforms (sessions, joins, stats...).
* ``streaming`` - Structured Streaming runners and stream jobs.
* ``plans``     - complete jobs over the raw tables, each ``(spark, base_dir)``.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run on executors (pandas and Arrow batch
# code) are shipped by value, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
