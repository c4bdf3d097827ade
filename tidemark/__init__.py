"""tidemark: available-to-promise stock on Spark.

Joins and aggregates keyed stock and order feeds whose results must follow
every change of either input: latest-value tables with deletes, running
totals, table-to-table joins and a symmetric latest-value join, on batch
DataFrames and on Structured Streaming, with JSON key/value topic records as
source and sink.

Modules:
  schemas     record types of the two feeds and of the results
  functions   column-level codecs and the projection formula
  sources     readers and writers for decoded logs and topic records
  operators   keyed state (snapshot and changelog), joins, folds
  plans       the end-to-end available-to-promise jobs and reports
  streaming   the same jobs as restartable Structured Streaming queries
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
