"""tessera: warehouse modelling on Apache Spark.

Builds a retail star schema (bronze, silver, SCD2 dimensions, facts and
roll-ups) and an order/customer Data Vault (hubs, links, satellites, business
vault and mart) from raw feeds, and keeps stored tables up to date with
update, delete, merge, history and layout jobs.  Every job is a DataFrame or
Structured Streaming plan; see README.md for the list.
"""

__version__ = "0.1.0"
