"""ridewx: trip and weather analytics on Spark.

Batch enrichment of taxi trips, a Structured Streaming weather feed, hourly
weather dimensions, marts, data-quality reports and demand/tipping analyses,
all written as DataFrame functions so Catalyst plans each job end to end.
"""

__version__ = "0.1.0"
