"""Connected components of rows linked by shared keys, as iterated joins.

Rows and keys form a bipartite graph: a row links to each key it holds. Each
round gives every key the smallest label of its rows, then every row the
smallest label of its keys, then replaces each label by the label of the row
it names (pointer jumping), so a long chain of links converges in about
log-many rounds rather than one round per link. Labels start as row ids and
are always ids of rows in the same component. No pair of rows is ever formed.

Key labels and row labels are written to the shared folder and read back
before they are joined. The lineage stays one step long, a lost executor
costs no earlier round, and both sides of each join get an exchange of their
own, so adaptive execution can split a key or component that holds a large
share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.session import staged


def components(memberships: DataFrame, node: str = "id", key: str = "key") -> DataFrame:
    """``(node, component)`` for every node that shares a key; component is the smallest node id.

    ``memberships`` holds one row per (node, key) link. Keys held by a single
    node cannot link anything and are dropped first. Labels only ever fall, so
    the rounds end when all rows of each key agree.
    """
    links = memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    shared = staged(links.groupBy("k").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("k"), "shared-keys")
    links = staged(links.join(shared, "k", "left_semi"), "links")
    labels = links.select("n").distinct().withColumn("label", F.col("n"))
    while True:
        seen = links.join(labels, "n").groupBy("k").agg(F.min("label").alias("low"), F.max("label").alias("high"))
        keys = staged(seen, "key-labels")
        if keys.where("low < high").isEmpty():
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
        hop = staged(links.join(keys, "k").groupBy("n").agg(F.min("low").alias("label")), "row-labels")
        jump = hop.select(F.col("n").alias("label"), F.col("label").alias("further"))
        labels = staged(
            hop.join(jump, "label", "left").select("n", F.least("label", F.coalesce("further", "label")).alias("label")), "labels"
        )
