"""blotter: incident-report analytics on Spark.

The package turns tables of timestamped, located incident reports into
frequency profiles, association rules, coded training tables and fitted
classifiers.  Everything is expressed with DataFrame operations and
``pyspark.ml`` so that Catalyst plans the work and Spark distributes it.

Layout:

* ``functions``  column expressions (text cleaning, calendar parts, formats)
* ``sources``    readers for the history table, raw CSV drops and coded text
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named analyses that read a table folder and return a result
* ``sinks``      text report writers
* ``streaming``  Structured Streaming versions of ingest, counts and upserts
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
