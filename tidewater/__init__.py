"""tidewater: sensor, event-time, change-capture and stream-ETL analytics on Spark.

Every operator is a plain function from DataFrame to DataFrame built from
Spark SQL expressions, windows, joins and aggregations, so Catalyst plans and
distributes the work.  Streaming jobs use Structured Streaming with
checkpoints kept in the folder named by ``spark.checkpoint.dir``.
"""

__version__ = "0.1.0"
