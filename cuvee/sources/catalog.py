"""Catalogue tables: schemas, loaders and input checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("winery_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ws_name", T.StringType()),
        T.StructField("ws_url", T.StringType()),
        T.StructField("deleted_at", T.TimestampType()),
        T.StructField("text_search", T.StringType()),
        T.StructField("vv_parings", T.StringType()),
        T.StructField("ws_paring", T.StringType()),
        T.StructField("pairing", T.StringType()),
    ]
)

WINE_COLUMNS = [f.name for f in WINE_SCHEMA.fields]

# The six columns an upstream source owns; the change feed carries new values for them.
SOURCE_COLUMNS = ["winery_name", "name", "ws_name", "ws_url", "vv_parings", "ws_paring"]

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("op", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS],
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SYNONYMS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

EXCLUSIONS_SCHEMA = T.StructType([T.StructField("tag", T.StringType())])

MATCH_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("id_a", T.LongType()),
        T.StructField("id_b", T.LongType()),
        T.StructField("same_wine", T.BooleanType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

LABEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

LABEL_SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("text_search", T.StringType()),
    ]
)

SCHEMAS = {
    "wine": WINE_SCHEMA,
    "wine_updates": UPDATES_SCHEMA,
    "pairing_synonyms": SYNONYMS_SCHEMA,
    "pairing_exclusions": EXCLUSIONS_SCHEMA,
    "wine_match_labels": MATCH_LABELS_SCHEMA,
    "label_runs": LABEL_RUNS_SCHEMA,
    "label_snapshots": LABEL_SNAPSHOTS_SCHEMA,
}


class SchemaError(ValueError):
    """An input table lacks a column or holds one of another type."""


def check_schema(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Fail unless ``df`` has every column of ``schema`` with its type.

    Extra columns are allowed. The check reads only the plan, so it is free.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in have:
            raise SchemaError(f"{table}: missing column {field.name}")
        got = have[field.name]
        want = field.dataType
        same = type(got) is type(want) or (
            isinstance(want, T.TimestampType) and isinstance(got, T.TimestampNTZType)
        )
        if not same:
            raise SchemaError(f"{table}.{field.name}: expected {want.simpleString()}, got {got.simpleString()}")
    return df


class KeyCheckError(ValueError):
    """A key column holds NULL or a repeated value."""


def check_unique_key(df: DataFrame, key: str = "id", table: str = "table") -> None:
    """Fail when ``key`` holds NULL or a value twice.

    One aggregation over the key; partial aggregation keeps the shuffle to one
    row per key per partition.
    """
    bad = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(key).isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise KeyCheckError(f"{table}.{key}: value {bad[0][key]!r} is NULL or repeated")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalogue table from a folder of Parquet tables and check its schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        check_schema(df, schema, name)
    return df


def load_wine(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "wine")
