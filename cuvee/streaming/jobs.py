"""Catalogue jobs as Structured Streaming queries.

Sources are folders that new Parquet files arrive in; each query keeps its
offsets (and any state) in a checkpoint folder, so a restart after a stop
neither loses nor repeats work. Results go to the Parquet file sink, which
commits each micro-batch exactly once through its own metadata log; readers of
the sink see only committed batches.

* fill labels / fill tags: stateless projections of the arriving rows. The sink
  is the filled table itself, so each value is in place once its batch commits.
* feed merge: per catalogue id, Spark's stateful aggregation holds the
  winning change by (change time, change id), so late changes win only when
  they beat it and older or redelivered changes have no effect; each batch's
  updated winners are written per epoch. Invalid rows go to a quarantine sink.
* label rebuild: every row is emitted with its fallback label; per raw
  preferred name, Spark's stateful aggregation holds the row count and the
  earliest row, which is emitted with the name as its label while the count
  is 1 and emitted again, revised, once the name repeats. The highest
  revision per id is current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuvee.functions import tags as tg
from cuvee.functions import text as tx
from cuvee.plans import updates as up
from cuvee.sources.catalog import SOURCE_COLUMNS, UPDATES_SCHEMA, WINE_COLUMNS, WINE_SCHEMA
from cuvee.sources.snapshots import COMPRESSION


def wine_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(WINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def updates_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def to_sink(df: DataFrame, sink_dir: str, checkpoint_dir: str, once: bool = True, name: str | None = None) -> StreamingQuery:
    """Append to a Parquet file sink; ``once`` processes what is available, then stops."""
    w = df.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.outputMode("append").start()


def run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ---- stateless fills ----------------------------------------------------------


def _unfilled(target: str, start_id: int) -> Column:
    return F.coalesce((F.col("id") > start_id) & F.col(target).isNull(), F.lit(False))


def fill_labels_stream(rows: DataFrame, start_id: int = 0) -> DataFrame:
    """Arriving rows with missing labels written in; ``filled`` marks those with id > ``start_id`` that had none."""
    missing = _unfilled("text_search", start_id)
    label = F.when(missing, tx.preferred("ws_name", "winery_name", "name")).otherwise(F.col("text_search"))
    return rows.withColumns({"text_search": label, "filled": missing})


def fill_tags_stream(rows: DataFrame, vocab: tg.Vocabulary, start_id: int = 0) -> DataFrame:
    """Arriving rows with missing tag lists written in, each list also as an array in ``tags``."""
    missing = _unfilled("pairing", start_id)
    merged = rows.withColumns({"filled": missing, "tags": F.when(missing, tg.merge_tags("vv_parings", "ws_paring", vocab))})
    return merged.withColumn("pairing", F.when(F.col("filled"), tg.encode_tags("tags")).otherwise(F.col("pairing")))


def filled_catalogue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that a fill stream keeps: every row that has arrived, with its value written in."""
    return spark.read.parquet(f"{out_dir}/sink").select(WINE_COLUMNS)


# ---- feed merge: winner per id as state -----------------------------------------

WINNER_FIELDS = ["id", "change_id", "op", *SOURCE_COLUMNS, "changed_at", "received_at"]


def winners_stream(updates: DataFrame) -> DataFrame:
    """Per id, the winning valid change so far, kept by Spark's stateful aggregation.

    ``max_by`` over (changed_at, change_id) is the state: a late change wins
    only when it beats the held winner, while older changes and redelivered
    copies leave it unchanged. The aggregation runs in the JVM with partial
    aggregation before the shuffle; in update mode each micro-batch emits the
    current winner of every id it touched.
    """
    valid = updates.where(up.invalid_reason().isNull())
    payload = F.struct(*[F.col(c) for c in WINNER_FIELDS])
    agg = valid.groupBy("id").agg(F.max_by(payload, F.struct("changed_at", "change_id")).alias("w"))
    return agg.select(*[F.col(f"w.{c}").alias(c) for c in WINNER_FIELDS])


def committed_epochs(spark: SparkSession, table_dir: str, epoch: int | None = None) -> dict[int, str]:
    """Folders of the micro-batches stored in full below ``table_dir``, or of one of them."""
    jvm = spark.sparkContext._jvm
    name = "*" if epoch is None else f"{epoch:020d}-*"
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/epoch={name}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [f.getPath().getParent() for f in found or []]
    return {int(f.getName()[len("epoch=") :].split("-")[0]): f.toString() for f in folders}


def store_epoch(batch: DataFrame, table_dir: str, epoch: int) -> None:
    """Store a micro-batch in a folder of its own, unless an earlier attempt has done so."""
    if not committed_epochs(batch.sparkSession, table_dir, epoch):
        path = f"{table_dir}/epoch={epoch:020d}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(path, compression=COMPRESSION)


def to_table_per_batch(df: DataFrame, table_dir: str, checkpoint_dir: str, output_mode: str = "update") -> StreamingQuery:
    """Write each micro-batch once to its own folder ``table_dir/epoch=<n>-<attempt>``.

    A replayed epoch whose folder was already committed is skipped, and an
    attempt that died mid-write left no committed files, so every batch is
    stored exactly once, nothing is ever deleted, and the sink works in
    output modes the file sink does not support.
    """
    return (
        df.writeStream.foreachBatch(lambda batch, epoch: store_epoch(batch, table_dir, epoch))
        .option("checkpointLocation", checkpoint_dir)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )


def quarantine_stream(updates: DataFrame) -> DataFrame:
    """Invalid changes with the reason, once each however often they are delivered."""
    bad = updates.withColumn("reason", up.invalid_reason()).where(F.col("reason").isNotNull())
    return bad.select("change_id", "reason", "id", "op", "changed_at").dropDuplicates(["change_id"])


def merged_from_winners(wine: DataFrame, winners: DataFrame) -> DataFrame:
    """The catalogue after the latest emitted winner per id is applied."""
    return up.merge(wine, up.latest(winners, with_values=True))


# ---- label rebuild: per-name counts as state -------------------------------------

REBUILD_OUT = "id long, source string, after string, rev int, name string"


def rows_stream(rows: DataFrame) -> DataFrame:
    """Every arriving row with its fallback label at revision 0.

    A blank name is final here; for a named row this is its label unless its
    name turns out to be unique, which the per-name state decides.
    """
    blank = tx.is_blank("ws_name")
    return rows.select(
        "id",
        F.when(blank, F.lit(tx.SOURCE_BLANK)).otherwise(F.lit(tx.SOURCE_DUP)).alias("source"),
        tx.compose("winery_name", "name").alias("after"),
        F.lit(0).alias("rev"),
        F.lit(None).cast("string").alias("name"),
    )


def name_state_stream(rows: DataFrame) -> DataFrame:
    """Per non-blank raw name: its row count and earliest row, kept as aggregation state.

    The earliest row is ordered by micro-batch timestamp, then id, so while a
    name has one row that row is the one to label with the name; the
    aggregation combines a hot name map-side before the shuffle.
    """
    named = rows.where(~tx.is_blank("ws_name")).select(
        "ws_name",
        F.current_timestamp().alias("__batch_ts"),
        F.struct(
            F.col("id"),
            tx.norm("ws_name").alias("unique_label"),
            tx.compose("winery_name", "name").alias("compose_label"),
        ).alias("__row"),
    )
    return named.groupBy("ws_name").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min_by("__row", F.struct("__batch_ts", F.col("__row.id"))).alias("first"),
    )


def name_revisions(states: DataFrame) -> DataFrame:
    """Label rows from name states: the first row is unique at count 1, revised once repeated."""
    unique = F.col("cnt") == 1
    return states.select(
        F.col("first.id").alias("id"),
        F.when(unique, F.lit(tx.SOURCE_WS_NAME)).otherwise(F.lit(tx.SOURCE_DUP)).alias("source"),
        F.when(unique, F.col("first.unique_label")).otherwise(F.col("first.compose_label")).alias("after"),
        F.when(unique, F.lit(1)).otherwise(F.lit(2)).alias("rev"),
        F.col("ws_name").alias("name"),
    )


def current_labels(revisions: DataFrame, start_id: int = 0) -> DataFrame:
    """The latest revision per id with id > ``start_id``.

    A label is given up as soon as any revision says that its name is repeated,
    whichever row that revision is about: clocks may disagree on which row of
    a name came first.
    """
    repeated = revisions.where("rev = 2").select("name").distinct()
    # Only labels that are names are looked up: the other rows hold no name, and would all meet in one task.
    unique = revisions.where("rev = 1").join(repeated, "name", "left_anti").select(revisions.columns)
    latest = revisions.where("rev <> 1").unionByName(unique).groupBy("id").agg(F.max_by(F.struct("source", "after"), "rev").alias("r"))
    return latest.where(F.col("id") > start_id).select("id", F.col("r.source").alias("source"), F.col("r.after").alias("after"))


# ---- runners: start, process what has arrived, read the committed result --------


def run_fill_labels(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fill labels for every row that has arrived in ``source_dir``; returns ``(id, after)`` of the filled rows.

    :func:`filled_catalogue` reads the table with the labels in place.
    """
    q = to_sink(fill_labels_stream(wine_stream(spark, source_dir, max_files_per_trigger)), f"{out_dir}/sink", f"{out_dir}/checkpoint")
    run([q])
    return spark.read.parquet(f"{out_dir}/sink").where("filled").select("id", F.col("text_search").alias("after"))


def run_fill_tags(
    spark: SparkSession,
    source_dir: str,
    synonyms: DataFrame,
    exclusions: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fill tag lists for every row that has arrived; returns ``(id, tags, after)`` of the filled rows.

    The vocabulary is fixed for the run. :func:`filled_catalogue` reads the
    table with the lists in place.
    """
    vocab = tg.load_vocabulary(synonyms, exclusions)
    stream = fill_tags_stream(wine_stream(spark, source_dir, max_files_per_trigger), vocab)
    run([to_sink(stream, f"{out_dir}/sink", f"{out_dir}/checkpoint")])
    return spark.read.parquet(f"{out_dir}/sink").where("filled").select("id", "tags", F.col("pairing").alias("after"))


def run_merge_updates(
    spark: SparkSession, wine: DataFrame, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply every feed row that has arrived to ``wine``; invalid rows go to ``out_dir/quarantine``."""
    updates = updates_stream(spark, source_dir, max_files_per_trigger)
    winners = to_table_per_batch(winners_stream(updates), f"{out_dir}/winners", f"{out_dir}/checkpoint/winners")
    bad = to_sink(quarantine_stream(updates), f"{out_dir}/quarantine", f"{out_dir}/checkpoint/quarantine")
    run([winners, bad])
    emitted = spark.read.schema(UPDATES_SCHEMA).parquet(f"{out_dir}/winners/epoch=*")
    return merged_from_winners(wine, emitted)


def run_rebuild_labels(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current table-wide unique-name labels for every row that has arrived.

    Two queries over the same arrivals: every row at revision 0 (file sink),
    and per-name state whose updated names are written each micro-batch as
    revisions 1 and 2. The highest revision per id is the current label.
    """
    rows = wine_stream(spark, source_dir, max_files_per_trigger)
    base = to_sink(rows_stream(rows), f"{out_dir}/rows", f"{out_dir}/checkpoint/rows")
    states = to_table_per_batch(
        name_revisions(name_state_stream(rows)), f"{out_dir}/names", f"{out_dir}/checkpoint/names"
    )
    run([base, states])
    revisions = spark.read.schema(REBUILD_OUT).parquet(f"{out_dir}/rows").unionByName(
        spark.read.schema(REBUILD_OUT).parquet(f"{out_dir}/names/epoch=*")
    )
    return current_labels(revisions)
