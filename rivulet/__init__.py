"""rivulet: change-data pipelines and order analytics as Spark DataFrame jobs.

Subpackages:
  functions  column expressions (dates, money, JSON and Avro record codecs)
  sources    readers for record frames, CSV text, landed tables and JDBC
  sinks      landed-table writers, snapshots and JDBC loads
  operators  DataFrame -> DataFrame transforms (CDC, quality, commerce, tables)
  plans      batch jobs that read a data folder and compose operators
  streaming  Structured Streaming landing, state and metrics jobs
"""

__all__ = ["model"]
