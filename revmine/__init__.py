"""revmine: distributed analytics over review-site data on Spark.

Subpackages:

* ``sources``: declared schemas, table readers, writers and stored snapshot tables.
* ``functions``: shared column expressions.
* ``operators``: the distributed algorithms (aggregates, itemsets, similarity joins,
  recommenders, graph traversal, sketches).
* ``plans``: end-to-end jobs over a folder of raw tables.
* ``streaming``: Structured Streaming versions of the ingest and profile jobs.
"""

__version__ = "0.1.0"
