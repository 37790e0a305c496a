"""The catalogue in a relational database: key-range reads and one set-based update.

Reading: the table is read as disjoint key ranges ``(lo, hi]``, one JDBC
partition each, so ranges meet without losing or doubling a row; the last
range is open-ended. The result is checked (schema, non-NULL unique ids)
before it is landed as a Parquet snapshot.

Writing: Spark's JDBC writer can insert but not update. The change set is
first written to a staging table, then one ``UPDATE ... WHERE EXISTS``
statement copies ``after`` into the target column inside one transaction,
committed once or rolled back on failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cuvee.sources import snapshots as snap
from cuvee.sources.catalog import WINE_SCHEMA, check_schema, check_unique_key


def range_predicates(bounds: Sequence[int], key: str = "id") -> list[str]:
    """WHERE clauses for ``(None, b0], (b0, b1], ..., (bn, None)``, covering every key.

    The first range also takes NULL keys, so the uniqueness check sees them.
    """
    edges = sorted(set(int(b) for b in bounds))
    if not edges:
        return ["1 = 1"]
    preds = [f"{key} <= {edges[0]} OR {key} IS NULL"]
    preds += [f"{key} > {lo} AND {key} <= {hi}" for lo, hi in zip(edges, edges[1:])]
    preds.append(f"{key} > {edges[-1]}")
    return preds


def read_ranges(
    spark: SparkSession, url: str, table: str, bounds: Sequence[int], properties: dict | None = None, key: str = "id"
) -> DataFrame:
    """Read ``table`` in parallel, one partition per key range."""
    return spark.read.jdbc(url, table, predicates=range_predicates(bounds, key), properties=properties or {})


def land_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    bounds: Sequence[int],
    out_root: str,
    properties: dict | None = None,
) -> str:
    """Copy the database table to a published Parquet snapshot; fail and publish nothing on bad input.

    The ids are checked in the written copy, since the live table may have changed since it was read.
    """
    df = read_ranges(spark, url, table, bounds, properties)
    check_schema(df, WINE_SCHEMA, table)
    path, _ = snap.write_snapshot(df.select(*[f.name for f in WINE_SCHEMA.fields]), out_root)
    check_unique_key(spark.read.parquet(path), "id", table)
    return snap.publish(spark, out_root, path)


def update_statement(table: str, staging: str, target: str, key: str = "id") -> str:
    """One set-based UPDATE copying ``after`` from the staging table for matching keys."""
    return (
        f"UPDATE {table} SET {target} = "
        f"(SELECT s.after FROM {staging} s WHERE s.{key} = {table}.{key}) "
        f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{key} = {table}.{key})"
    )


def apply_update(
    spark: SparkSession,
    changes: DataFrame,
    url: str,
    table: str,
    target: str,
    staging: str,
    properties: dict | None = None,
    key: str = "id",
) -> int:
    """Stage ``changes`` (key and after) and apply them with one committed statement.

    Returns the number of rows the statement updated. On any failure the
    transaction is rolled back and the table is left as it was.
    """
    props = properties or {}
    changes.select(key, "after").write.jdbc(url, staging, mode="overwrite", properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        updated = stmt.executeUpdate(update_statement(table, staging, target, key))
        conn.commit()
        return updated
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
