"""portcullis: security-event analytics for physical access control, on Spark.

Every operator is a function from DataFrames to a DataFrame.  The
``plans`` package wires operators to the landed Parquet tables; the
``streaming`` package runs the incremental jobs on Structured Streaming.
"""

__all__ = ["session"]
