"""eventide: event-stream analytics on Spark.

Windows, late data, interval and temporal joins, row-pattern matching, keyed
stateful processing, changelog/CDC pipelines, materialized tables and vector
search, written on the public DataFrame, SQL and Structured Streaming APIs.

Layout:
    functions  column expressions (cleaning, parsing, geo, JSON)
    sources    table scans, declared-schema file reads, sinks and connectors
    operators  reusable DataFrame -> DataFrame operators
    plans      the analytics jobs, one function per job taking (spark, root)
    streaming  Structured Streaming forms of the operators
"""

__version__ = "0.1.0"
