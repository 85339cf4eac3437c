"""clickforge: clickstream ingestion and load auditing on Spark.

The package turns self-describing JSON tracker messages into validated,
flattened event tables plus a separate record of rejected rows, plans and
audits incremental loads from control tables, records streaming progress, and
replicates date-partitioned lake files with verification.  Every operator is
a plain function from DataFrames to a DataFrame; clock, time zone, paths and
formats are arguments.
"""

__version__ = "1.0.0"
