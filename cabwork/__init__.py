"""cabwork: Spark jobs for city trip records.

The package loads landed monthly CSV files into typed tables and a partitioned
Parquet lake, builds day-partitioned warehouse copies, conforms the yellow and
green taxi feeds to one staging schema, and answers questions about trip
volume, tips, destinations, routes and dispatch bases.  Every job is a plain
DataFrame plan so Catalyst can prune columns, push filters into the Parquet
scan and pick join strategies by size.

Sub-packages:

* ``functions`` - column expressions (casts, trip key, payment label, periods)
* ``operators`` - reusable DataFrame operators (zone joins, shares, top-k,
  graph iterations)
* ``sources`` - readers: landed CSV lines, CSV files, external tables, fetches
* ``sinks`` - writers: lake partitions, catalog tables, views
* ``plans`` - the queries themselves, one function per question
* ``streaming`` - Structured Streaming jobs over the same feeds
"""

__all__ = ["session", "schemas", "tables"]
