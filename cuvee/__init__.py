"""cuvee: catalogue cleaning and backfill jobs for Apache Spark.

The package fills two derived columns of a wine catalogue at scale: a search
label (``text_search``) and a canonical food-pairing list (``pairing``). It
also finds duplicate names and duplicate key groups, merges an upstream change
feed, and publishes each result as a new snapshot.

Layout:

* ``cuvee.functions``  column expressions (whitespace rules, label rules,
  tag splitting and encoding) built from Spark's built-in functions.
* ``cuvee.operators``  table-level operators: duplicate detection, change
  sets, tag pipelines, clustering, similarity joins and sketches.
* ``cuvee.sources``    catalogue readers, schema checks, snapshot publishing
  and the JDBC connector.
* ``cuvee.plans``      end-to-end jobs and reports composed from operators.
* ``cuvee.streaming``  the same jobs as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
