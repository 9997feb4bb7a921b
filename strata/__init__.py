"""strata: medallion (bronze, silver, gold) pipelines and customer analytics on Spark.

The package is a set of DataFrame functions with I/O at the edges:

* ``sources``   - landing-zone CSV scans with file lineage, JDBC and key-value export ingestion.
* ``functions`` - column expressions (lenient casts, text cleaning, money arithmetic, type-tag unwrapping).
* ``operators`` - reusable relational steps (validation, latest-row dedup, upsert, archive, schema work).
* ``plans``     - whole jobs: the sales ELT, silver and gold tables, catalog discovery, reports.
* ``streaming`` - the incremental versions of those jobs on Structured Streaming.
"""

__version__ = "0.1.0"
