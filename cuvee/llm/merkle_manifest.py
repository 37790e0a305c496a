"""A Merkle tree over all rows of a dataset, and a proof for every row.

Each row's digest is a leaf. The leaves of a group, such as a source, are put in
order, every ``RUN`` neighbours are hashed into a parent, and so on up to the
group's root; the groups' roots form one more tree in the same way.

A block holds ``BLOCK`` neighbouring nodes of a level as one string of hex
digests. Digests have a fixed width, so parents are hashes of substrings, and
what flanks a digest in its run are its siblings. The roots of all blocks are
the next, far smaller level. Proofs come back down the same way, and are
complete once they reach the rows, so they are never shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.session import staged

# Children of a node, and nodes of a block, which is two levels high.
RUN = 16
BLOCK = RUN * RUN
WIDTH = 64

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEP = "struct<before:string,after:string>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 over all values, each as its size in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _parents(level: Column) -> Column:
    """The next level of a string of digests: one digest for every ``RUN`` of them."""
    last = F.floor((F.length(level) - 1) / (RUN * WIDTH)).cast("int")
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.substring(level, i * RUN * WIDTH + 1, F.lit(RUN * WIDTH)), 256))
    return F.array_join(runs, "")


def _step(level: str, i: str) -> Column:
    """The digests before and after place ``i`` of a run."""
    at = F.col(i) * WIDTH
    return F.array(F.struct(F.substring(level, F.lit(1), at).alias("before"), F.substring(level, at + WIDTH + 1, F.lit(RUN * WIDTH)).alias("after")))


def _numbered(nodes: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Adds each node's place ``i`` within its group ``g``, in the given order, and the group's size ``n``; also the largest size.

    Nodes are range-partitioned, so a group of any size is numbered by many tasks.
    """
    dealt = staged(nodes.repartitionByRange("g", *order).withColumn("part", F.spark_partition_id()), "merkle-order")
    sizes = dealt.groupBy("g", "part").agg(F.count(F.lit(1)).alias("own"))
    group = Window.partitionBy("g")
    earlier = F.sum("own").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("own")
    sizes = staged(sizes.select("g", "part", earlier.alias("earlier"), F.sum("own").over(group).alias("n")), "merkle-sizes")
    place = F.row_number().over(Window.partitionBy("g", "part").orderBy(*order)) - 1
    numbered = dealt.join(sizes, ["g", "part"]).select("g", "item", "h", "n", (F.col("earlier") + place).alias("i"))
    return numbered, sizes.agg(F.max("n")).first()[0] or 0


def _proofs(nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(g, item, h, path)`` and the columns of ``above``: the steps from every node to the root.

    ``above`` takes the roots ``(g, h)`` of all groups and returns their own
    path and further columns.
    """
    if largest <= 1:
        return nodes.select("g", "item", "h").join(above(nodes.select("g", "h")), "g")
    members = F.sort_array(F.collect_list(F.struct("i", "h", "item"))).alias("m")
    blocks = nodes.groupBy("g", "n", F.floor(F.col("i") / BLOCK).alias("block")).agg(members)
    blocks = blocks.select("g", "n", "block", F.col("m.item").alias("items"), F.array_join("m.h", "").alias("low"))
    # A block of a larger group goes up two levels, even if it holds one node.
    blocks = staged(blocks.withColumn("high", F.when(F.col("n") > 1, _parents(F.col("low")))), "merkle-blocks")
    top = F.when(F.col("n") > RUN, _parents(F.col("high"))).otherwise(F.coalesce("high", "low"))
    roots = blocks.select("g", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("i"), F.col("block").alias("item"), top.alias("h"))
    rest = _proofs(roots, -(-largest // BLOCK), above).drop("h").withColumnsRenamed({"item": "block", "path": "rest"})

    none = F.array().cast(f"array<{_STEP}>")
    runs = blocks.join(rest, ["g", "block"]).withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.size("items") - 1) / RUN).cast("int"))))
    runs = runs.withColumns(
        {
            "rest": F.concat(F.when(F.col("n") > RUN, _step("high", "run")).otherwise(none), "rest"),
            "low": F.substring("low", F.col("run") * RUN * WIDTH + 1, F.lit(RUN * WIDTH)),
            "items": F.slice("items", F.col("run") * RUN + 1, RUN),
        }
    )
    kept = [c for c in rest.columns if c not in ("g", "block", "rest")]
    each = runs.select("g", "n", "low", "rest", *kept, F.posexplode("items").alias("at", "item"))
    path = F.concat(F.when(F.col("n") > 1, _step("low", "at")).otherwise(none), "rest")
    return each.select("g", "item", F.substring("low", F.col("at") * WIDTH + 1, F.lit(WIDTH)).alias("h"), path.alias("path"), *kept)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the steps of its proof lead to."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def prove_rows(
    docs: DataFrame,
    received: Mapping[str, str] | None = None,
    key: str = "doc_id",
    group: str = "source",
    columns: Sequence[str] = LEAF_COLUMNS,
) -> DataFrame:
    """``(key, leaf, subroot, root, siblings, folded_root)``: every row's place in the manifest, and a check of its copy.

    ``siblings`` joins the digests that prove the row, from the leaf up to the
    root. ``received`` names, for columns of the leaf, those that hold the
    values of a copy under test; ``folded_root`` is the root that the copy
    leads to, and equals ``root`` only if nothing has changed.

    Rows without a key or group are rows like others and come first. Rows that
    share a key are ordered by their digests, and equal rows are leaves of
    their own. An empty table has no root and gives no rows.
    """
    received = received or {}
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(r)) for c, r in received.items()], F.lit(True))
    changed = F.when(~same, row_digest([received.get(c, c) for c in columns]))
    g = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = docs.select(g.alias("g"), F.struct(F.col(key).alias("key"), changed.alias("copy")).alias("item"), row_digest(columns).alias("h"))

    def whole(roots: DataFrame) -> DataFrame:
        nodes, n = _numbered(roots.select(F.lit("").alias("g"), F.col("g").alias("item"), "h"), ["item"])
        found = _proofs(nodes, n, lambda top: top.select("g", F.array().cast(f"array<{_STEP}>").alias("path"), F.col("h").alias("root")))
        return found.select(F.col("item").alias("g"), F.col("h").alias("subroot"), "path", "root")

    # Digests are stored before they are ordered, so that each text is read once.
    rows = _proofs(*_numbered(staged(leaves, "merkle-leaves"), ["item.key", "h"]), whole)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return rows.select(
        F.col("item.key").alias(key), F.col("h").alias("leaf"), "subroot", "root",
        siblings.alias("siblings"), fold(F.coalesce("item.copy", "h"), F.col("path")).alias("folded_root"),
    )
