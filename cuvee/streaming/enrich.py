"""The enriched catalogue kept current while its rows and the change feed stream in.

One streaming query reads both sources, so a checkpoint covers the progress in
both. Each micro-batch is stored once in an arrival log. At a fixed interval the
next snapshot is published: every row that has arrived is merged with the winning
change of its id and filled. The state per id is thus kept in tables on shared
storage: the row as it arrived, if it has, and the change that wins so far, which
may have come first. Rows without news are filled again too. That takes more
computing than taking over their last values, but so each snapshot moves a row only
once, straight to the file of its id range.

A snapshot is named after the last micro-batch in it. A run that stopped between
storing a batch and publishing it does the missing part when it starts again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cuvee.plans import publish as pb
from cuvee.plans import updates as up
from cuvee.sources import snapshots as snap
from cuvee.sources.catalog import UPDATES_SCHEMA, WINE_COLUMNS, WINE_SCHEMA
from cuvee.streaming import jobs

ARRIVALS = T.StructType([T.StructField("row", WINE_SCHEMA), T.StructField("change", UPDATES_SCHEMA)])


def arrivals_stream(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Both streams as one, each arrival in the column of its source."""
    row = rows.select(F.struct(*WINE_SCHEMA.names).alias("row"), F.lit(None).cast(UPDATES_SCHEMA).alias("change"))
    change = changes.select(F.lit(None).cast(WINE_SCHEMA).alias("row"), F.struct(*UPDATES_SCHEMA.names).alias("change"))
    return row.unionByName(change)


class EnrichedCatalogue:
    """The tables below ``out_dir``: arrival log, winning changes, quarantine and published catalogue."""

    def __init__(self, spark: SparkSession, out_dir: str, synonyms: DataFrame, exclusions: DataFrame) -> None:
        self.spark, self.vocabulary = spark, (synonyms, exclusions)
        self.log, self.winners, self.quarantine, self.root = (f"{out_dir}/{t}" for t in ("arrivals", "winners", "quarantine", "catalogue"))

    def published_epoch(self) -> int:
        """The last micro-batch in the current snapshot, or -1."""
        path = snap.current_version(self.spark, self.root)
        return int(path.rsplit("/", 1)[1][1:].split("-")[0]) if path else -1

    def _arrived(self, column: str, after: int, until: int) -> DataFrame:
        epochs = jobs.committed_epochs(self.spark, self.log)
        paths = [p for e, p in sorted(epochs.items()) if after < e <= until]
        return self.spark.read.schema(ARRIVALS).parquet(*paths).where(F.col(column).isNotNull()).select(f"{column}.*")

    def _quarantine(self, changes: DataFrame, epoch: int) -> None:
        bad = up.quarantine(changes)
        if jobs.committed_epochs(self.spark, self.quarantine):
            bad = bad.join(self.spark.read.parquet(f"{self.quarantine}/epoch=*").select("change_id"), "change_id", "left_anti")
        jobs.store_epoch(bad, self.quarantine, epoch)

    def publish(self, epoch: int) -> None:
        """Publish the catalogue with every arrival up to and including ``epoch``, unless that has been done."""
        last = self.published_epoch()
        if last >= epoch:
            return
        before = snap.current_version(self.spark, self.root)
        changes = self._arrived("change", last, epoch)
        self._quarantine(changes, epoch)

        version = f"v{epoch:020d}-{uuid.uuid4().hex[:8]}"
        known = [self.spark.read.parquet(f"{self.winners}/{before.rsplit('/', 1)[1]}")] if before else []
        winners = up.latest(reduce(DataFrame.unionByName, known, changes.select(UPDATES_SCHEMA.names)), with_values=True)
        # Winners are stored as changes, so that later ones are weighed against them alike.
        winners = winners.withColumn("received_at", F.lit(None).cast("timestamp")).select(UPDATES_SCHEMA.names)
        winners = self.spark.read.parquet(snap.write_table(winners, f"{self.winners}/{version}"))

        own = self._arrived("row", -1, epoch).where("id is not null")
        merged = up.merge_by_ranges(own, winners, pb.id_bounds(own, winners))
        table = pb.enriched(merged, *self.vocabulary).select(WINE_COLUMNS)
        # The merge has put the rows into id ranges and in order.
        path, _ = snap.write_snapshot(table, self.root, version=version, sort_by=None)
        snap.publish(self.spark, self.root, path)


def start(
    catalogue: EnrichedCatalogue, rows: DataFrame, changes: DataFrame, checkpoint_dir: str, publish_every: int, trigger: dict
) -> StreamingQuery:
    """Start the query; a snapshot is published with every ``publish_every``-th micro-batch.

    With ``trigger={"processingTime": "1 minute"}`` that is every so many minutes.
    """

    def take_in(batch: DataFrame, epoch: int) -> None:
        jobs.store_epoch(batch, catalogue.log, epoch)
        if (epoch + 1) % publish_every == 0:
            catalogue.publish(epoch)

    stream = arrivals_stream(rows, changes).writeStream.foreachBatch(take_in)
    return stream.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


def run_enrich(
    spark: SparkSession,
    rows_dir: str,
    changes_dir: str,
    synonyms: DataFrame,
    exclusions: DataFrame,
    out_dir: str,
    publish_every: int = 2,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in all that has arrived in both folders, publish the rest, and return the last snapshot."""
    catalogue = EnrichedCatalogue(spark, out_dir, synonyms, exclusions)
    rows = jobs.wine_stream(spark, rows_dir, max_files_per_trigger)
    changes = jobs.updates_stream(spark, changes_dir, max_files_per_trigger)
    jobs.run([start(catalogue, rows, changes, f"{out_dir}/checkpoint", publish_every, {"availableNow": True})])
    if stored := jobs.committed_epochs(spark, catalogue.log):
        catalogue.publish(max(stored))
    return snap.read_published(spark, catalogue.root)
