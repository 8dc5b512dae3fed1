"""Event-stream analytics on Spark.

Detect silent sensors in event time, analyse watermarks and late data, count
words in watched log directories, load append and keyed tables, convert between
tables and changelogs, measure freshness and encode topic records -- all as
DataFrame and Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
