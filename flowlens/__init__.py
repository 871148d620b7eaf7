"""flowlens: network-traffic analytics on Spark.

The package turns exported flow records, dissected packet captures and the
packet topics of a message broker into reports and streaming aggregates.
Every operator is a function from DataFrame to DataFrame, so the same code
serves batch backfills and Structured Streaming jobs.

Sub-packages:

* ``functions``  - null-safe scalar expressions (epoch text, ratios, JSON).
* ``operators``  - reusable relational building blocks (top-1 per group,
  ties, checked broadcast joins, sorted expansion, connected components).
* ``sources``    - readers and writers: typed CSV, catalog tables, JDBC,
  broker topics (Kafka or a file-backed topic log).
* ``plans``      - the product: flow cleaning, the ten flow reports, packet
  publishing and decoding, capture backfills and traffic analytics.
* ``streaming``  - windowed consumers, the endpoint join, update-log sinks.
* ``jobs``       - each job run over a folder that holds the input tables.
"""

__version__ = "0.1.0"
