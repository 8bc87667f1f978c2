"""Football pass networks on Spark.

The package turns landed match feeds (nested event and match records) into a
silver table of completed-pass counts, keeps a keyed gold fact table and a
match catalogue current through idempotent upserts, builds the player pass
graph and scores it with weighted PageRank and exact betweenness centrality.

Layout:

* ``sources``   readers for landed tables and files (Parquet, JSON, CSV, HTTP)
* ``functions`` column expressions shared by the operators
* ``operators`` ``DataFrame -> DataFrame`` building blocks
* ``sinks``     writers: Parquet/CSV exports, versioned tables, landing, JDBC
* ``plans``     the named jobs, each a function of ``(spark, tables_dir)``
* ``streaming`` incremental jobs built on Structured Streaming
"""

__all__ = ["session"]
