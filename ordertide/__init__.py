"""ordertide: order-stream analytics on Spark.

Typed ingest of JSON order messages, per-customer and per-region running
totals, event-time windowed revenue with watermarks, upsert/append/print/file
sinks and restartable streaming jobs.  Every transform is a plain
``DataFrame -> DataFrame`` function that works on batch and streaming input.
"""

__version__ = "0.1.0"
