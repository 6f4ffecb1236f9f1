"""Retail order analytics on Spark.

The package cleans three raw retail inputs (landed order documents, a product
catalogue export and a warehouse customer extract), checks them against the
serving-table contracts, publishes them, and answers reporting questions over
them.  Everything runs as DataFrame plans so that Catalyst and Tungsten pick
the physical strategy and the work spreads over a cluster.

Layout:

* ``functions``  column expressions (date parsing, money, cards, contact keys)
* ``sources``    readers and writers for files, catalog tables and JDBC
* ``operators``  reusable DataFrame -> DataFrame steps (cleaning, versions,
  product matching, contracts, ranking, graph components)
* ``plans``      the reports and load jobs, each as ``job(spark, source_dir)``
* ``streaming``  Structured Streaming versions of the landing-zone jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
