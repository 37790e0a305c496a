"""Catalogue commands: each reads the tables from a folder and runs one job.

Every function takes ``(spark, root)``, where ``root`` is a folder holding the
catalogue tables as ``<name>.parquet``, and returns the job's result as a
lazy DataFrame. Jobs that publish a snapshot write it below ``out`` (default:
a new folder under the session's ``spark.checkpoint.dir``) and return the
published table read back. Parameters default to the values a nightly run
uses; the keyword arguments change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions import tags as tg
from cuvee.functions import text as tx
from cuvee.operators import changes as ch
from cuvee.operators import duplicates as dup
from cuvee.operators import sketches as sk
from cuvee.operators import tags as ot
from cuvee.plans import history as hs
from cuvee.plans import labels as lb
from cuvee.plans import matching as mt
from cuvee.plans import name_counts as nc
from cuvee.plans import publish as pb
from cuvee.plans import reports as rp
from cuvee.plans import resume as rs
from cuvee.plans import suggestions as sg
from cuvee.plans import tags as tp
from cuvee.plans import updates as up
from cuvee.plans import versions as vs
from cuvee.session import run_dir, staged
from cuvee.sources import snapshots as snap
from cuvee.sources.catalog import check_unique_key, load, load_wine

# Worker key range used by the range variants: (1000, 50000].
RANGE_START_ID = 1000
RANGE_END_ID = 50000
# Group-size band used by the band variants, both ends inclusive.
BAND_MIN_COUNT = 3
BAND_MAX_COUNT = 50
PREVIEW_LIMIT = 10
REPAIR_LIMIT = 100
# Collation of the source database: case- and accent-insensitive Unicode.
DB_COLLATION = "UNICODE_CI_AI"


# ---- text rules over the whole table -------------------------------------


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace-normalised producer, product and preferred names per row."""
    w = load_wine(spark, root)
    return w.select("id", *[tx.norm(c).alias(c) for c in ("winery_name", "name", "ws_name")])


def flag_blank(spark: SparkSession, root: str) -> DataFrame:
    """Per row, whether producer, product and preferred names are blank."""
    w = load_wine(spark, root)
    return w.select("id", *[tx.is_blank(c).alias(f"{c}_blank") for c in ("winery_name", "name", "ws_name")])


def compose_label(spark: SparkSession, root: str) -> DataFrame:
    """Producer plus product name per row, without repeating a contained producer."""
    w = load_wine(spark, root)
    return w.select("id", tx.compose("winery_name", "name").alias("label"))


def compose_label_null_text(spark: SparkSession, root: str, null_text: str = "None") -> DataFrame:
    """As compose_label with legacy parity: a NULL input first becomes the text 'None'."""
    w = load_wine(spark, root)
    return w.select("id", tx.compose("winery_name", "name", null_text=null_text).alias("label"))


def preferred_label(spark: SparkSession, root: str) -> DataFrame:
    """Normalised preferred name per row, falling back to producer plus product name."""
    w = load_wine(spark, root)
    return w.select("id", tx.preferred("ws_name", "winery_name", "name").alias("label"))


def unique_label(spark: SparkSession, root: str) -> DataFrame:
    """Preferred name only when unique in the table, with provenance; every row."""
    return lb.unique_labels(load_wine(spark, root)).select("id", "source", "label")


# ---- duplicates -----------------------------------------------------------


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """(winery_name, ws_name, ws_url) triples held by two or more rows."""
    return dup.duplicate_groups(load_wine(spark, root))


def duplicate_size_band(
    spark: SparkSession, root: str, min_count: int = BAND_MIN_COUNT, max_count: int = BAND_MAX_COUNT
) -> DataFrame:
    """Duplicate groups whose size lies within an inclusive band."""
    return dup.duplicate_groups(load_wine(spark, root), min_count=min_count, max_count=max_count)


def duplicate_ws_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw preferred names held by two or more rows."""
    return dup.duplicate_values(load_wine(spark, root), "ws_name")


def duplicate_ws_names_nocase(spark: SparkSession, root: str) -> DataFrame:
    """Preferred names repeated when case is ignored, with the number of spellings."""
    return dup.duplicate_values(
        load_wine(spark, root), "ws_name", key="lower", key_col="name_key", spellings_col="n_spellings"
    )


def duplicate_group_members(spark: SparkSession, root: str) -> DataFrame:
    """Every row of a duplicate group with its group size."""
    w = load_wine(spark, root)
    members = dup.group_members(w, dup.duplicate_groups(w))
    return members.select("id", *dup.GROUP_KEYS, "group_size")


def flag_duplicate_ws_names(spark: SparkSession, root: str) -> DataFrame:
    """Per row, whether its raw preferred name is repeated in the table."""
    w = load_wine(spark, root)
    names = dup.duplicate_values(w, "ws_name", key_col="__name_key")
    return dup.flag_duplicates(w, names, "ws_name", "ws_name_dup", dup_key_col="__name_key").select(
        "id", "ws_name_dup"
    )


def duplicate_rate_by_winery(spark: SparkSession, root: str) -> DataFrame:
    """Per producer: rows, duplicate-group members, repeated-name rows and soft-deleted rows."""
    return rp.duplicate_rate_by_winery(load_wine(spark, root))


def duplicate_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate groups and their rows per group size."""
    return rp.duplicate_size_histogram(load_wine(spark, root))


def duplicate_group_report(spark: SparkSession, root: str) -> DataFrame:
    """Each duplicate group with member ids, soft-deleted count and candidate labels."""
    return rp.duplicate_group_report(load_wine(spark, root))


# ---- label jobs -----------------------------------------------------------


def fill_labels(spark: SparkSession, root: str, start_id: int = 0, end_id: int | None = None) -> DataFrame:
    """Labels for every unfilled row with id > 0; fails if an id is NULL or repeated."""
    wine = load_wine(spark, root)
    check_unique_key(wine, "id", "wine")
    return lb.fill_labels(wine, start_id, end_id)


def fill_labels_id_range(
    spark: SparkSession, root: str, start_id: int = RANGE_START_ID, end_id: int = RANGE_END_ID
) -> DataFrame:
    """Labels for the unfilled rows of one worker's key range (start, end]."""
    return lb.fill_labels(load_wine(spark, root), start_id, end_id)


def rebuild_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every row with id > 0 relabelled, preferring names unique in the whole table."""
    return lb.rebuild_labels(load_wine(spark, root))


def rebuild_labels_id_range(
    spark: SparkSession, root: str, start_id: int = RANGE_START_ID, end_id: int = RANGE_END_ID
) -> DataFrame:
    """The label rebuild inside one key range, with duplicate names from the whole table."""
    return lb.rebuild_labels(load_wine(spark, root), start_id, end_id)


def rebuild_labels_preview(spark: SparkSession, root: str, limit: int = PREVIEW_LIMIT) -> DataFrame:
    """Dry run: the first ``limit`` rebuild rows by id; nothing is written."""
    return lb.rebuild_labels(load_wine(spark, root), limit=limit)


def rebuild_labels_nocase(spark: SparkSession, root: str) -> DataFrame:
    """The label rebuild with names repeated ignoring case counted as duplicates."""
    return lb.rebuild_labels(load_wine(spark, root), key="lower")


def rebuild_labels_db_collation(spark: SparkSession, root: str, collation: str = DB_COLLATION) -> DataFrame:
    """The label rebuild with duplicate names found under the source database's collation."""
    return lb.rebuild_labels(load_wine(spark, root), collation=collation)


def repair_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every member of a duplicate group with id > 0, relabelled from producer plus name."""
    return lb.repair_duplicate_groups(load_wine(spark, root))


def repair_duplicate_groups_band(
    spark: SparkSession, root: str, min_count: int = BAND_MIN_COUNT, max_count: int = BAND_MAX_COUNT
) -> DataFrame:
    """The repair restricted to groups whose whole-table size lies in a band."""
    return lb.repair_duplicate_groups(load_wine(spark, root), min_count=min_count, max_count=max_count)


def repair_duplicate_groups_limited(spark: SparkSession, root: str, limit: int = REPAIR_LIMIT) -> DataFrame:
    """The first ``limit`` repaired members by id."""
    return lb.repair_duplicate_groups(load_wine(spark, root), limit=limit)


def repair_duplicate_groups_id_range(
    spark: SparkSession, root: str, start_id: int = RANGE_START_ID, end_id: int = RANGE_END_ID
) -> DataFrame:
    """The repair inside one key range, with group sizes from the whole table."""
    return lb.repair_duplicate_groups(load_wine(spark, root), start_id, end_id)


def label_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Labels the rebuild would give to more than one row."""
    return lb.label_collisions(lb.rebuild_labels(load_wine(spark, root)))


def label_changes_effective(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild rows that would change the stored label."""
    return lb.effective_changes(lb.rebuild_labels(load_wine(spark, root)))


def unfillable_labels(spark: SparkSession, root: str) -> DataFrame:
    """Unfilled rows whose label stays NULL."""
    return lb.unfillable_labels(load_wine(spark, root))


def label_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild rows per provenance, with NULL results and effective changes."""
    return lb.label_source_counts(lb.rebuild_labels(load_wine(spark, root)))


# ---- run reports ----------------------------------------------------------


def run_summary_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """One-row report of a full label rebuild."""
    return rp.summarize_rebuild(load_wine(spark, root))


def run_summary_repair_limited(spark: SparkSession, root: str, limit: int = REPAIR_LIMIT) -> DataFrame:
    """One-row report of a duplicate-group repair stopped after ``limit`` rows."""
    return rp.summarize_repair_limited(load_wine(spark, root), limit)


def run_summary_fill_labels(spark: SparkSession, root: str) -> DataFrame:
    """One-row report of a missing-label fill."""
    return rp.summarize_fill_labels(lb.fill_labels(load_wine(spark, root)))


def blank_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank and badly spaced values per text column."""
    return rp.blank_profile(load_wine(spark, root))


# ---- tags -----------------------------------------------------------------


def _vocab_tables(spark: SparkSession, root: str):
    return load(spark, root, "pairing_synonyms"), load(spark, root, "pairing_exclusions")


def _vocab(spark: SparkSession, root: str) -> tg.Vocabulary:
    return tg.load_vocabulary(*_vocab_tables(spark, root))


def split_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of the vv tag list, split on commas outside brackets."""
    return ot.split_rows(load_wine(spark, root))


def canonicalize_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each split token mapped to the canonical vocabulary."""
    return ot.canonical_rows(load_wine(spark, root), _vocab(spark, root))


def exclude_tags(spark: SparkSession, root: str) -> DataFrame:
    """Canonical tokens that are not on the exclusion list."""
    return ot.excluded_rows(load_wine(spark, root), _vocab(spark, root))


def dedupe_tags(spark: SparkSession, root: str) -> DataFrame:
    """Kept tokens without case-insensitive repeats, first spelling kept."""
    return ot.deduped_rows(load_wine(spark, root), _vocab(spark, root))


def merge_tags(spark: SparkSession, root: str) -> DataFrame:
    """Both tag sources merged into one canonical list per row."""
    syn, exc = _vocab_tables(spark, root)
    return tp.merged(load_wine(spark, root), syn, exc)


def encode_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each merged list as the stored JSON text, NULL when empty."""
    syn, exc = _vocab_tables(spark, root)
    return tp.encoded(load_wine(spark, root), syn, exc)


def fill_tags(spark: SparkSession, root: str) -> DataFrame:
    """Merged tags and stored JSON for every row with NULL pairing and id > 0."""
    syn, exc = _vocab_tables(spark, root)
    return tp.fill_tags(load_wine(spark, root), syn, exc)


def fill_tags_preview(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first ``n`` tag-fill rows by id with inputs, merged list and stored value."""
    syn, exc = _vocab_tables(spark, root)
    return tp.preview_fill(load_wine(spark, root), syn, exc, n)


def unfillable_tags(spark: SparkSession, root: str) -> DataFrame:
    """Unfilled rows whose merged list is empty."""
    syn, exc = _vocab_tables(spark, root)
    return tp.unfillable_tags(load_wine(spark, root), syn, exc)


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Rows per merged tag."""
    syn, exc = _vocab_tables(spark, root)
    return tp.tag_frequency(tp.merged(load_wine(spark, root), syn, exc))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Rows per pair of merged tags listed together."""
    syn, exc = _vocab_tables(spark, root)
    return tp.tag_cooccurrence(tp.merged(load_wine(spark, root), syn, exc))


def unmapped_tags(spark: SparkSession, root: str) -> DataFrame:
    """Raw tag keys that match no synonym and no exclusion."""
    syn, exc = _vocab_tables(spark, root)
    return tp.unmapped_tags(load_wine(spark, root), syn, exc)


def top_unmapped_tags(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent unmapped tag keys."""
    return tp.top_unmapped_tags(unmapped_tags(spark, root), k)


def synonym_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Shadowed and chained entries of the synonym table."""
    return tp.synonym_conflicts(load(spark, root, "pairing_synonyms"))


def synonym_usage(spark: SparkSession, root: str) -> DataFrame:
    """Candidate occurrences rewritten by each synonym entry."""
    return tp.synonym_usage(load_wine(spark, root), load(spark, root, "pairing_synonyms"))


def run_summary_fill_tags(spark: SparkSession, root: str) -> DataFrame:
    """One-row report of a missing-tag fill."""
    return rp.summarize_fill_tags(fill_tags(spark, root))


# ---- change feed and published snapshots ----------------------------------


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out or run_dir(spark, job)


def validate_wine_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Invalid feed rows with their reason, written to a quarantine table and read back."""
    path = f"{_out(spark, out, 'validate_wine_updates')}/quarantine"
    snap.write_table(up.quarantine(load(spark, root, "wine_updates")), path)
    return spark.read.parquet(path)


def dedupe_wine_updates(spark: SparkSession, root: str) -> DataFrame:
    """The change feed with redelivered copies removed."""
    return up.dedupe(load(spark, root, "wine_updates"))


def latest_wine_updates(spark: SparkSession, root: str) -> DataFrame:
    """The winning valid change per id, by change time then change id."""
    return up.latest(load(spark, root, "wine_updates"))


def update_tie_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose winning change time is shared, so the change id decides the winner."""
    return up.tie_report(load(spark, root, "wine_updates"))


def merge_wine_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The catalogue after the change feed, published as a new snapshot."""
    path, _ = pb.merge_and_publish(load_wine(spark, root), load(spark, root, "wine_updates"), _out(spark, out, "merge_wine_updates"))
    return spark.read.parquet(path)


def apply_label_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The catalogue with the duplicate-group repair applied, published as a new snapshot."""
    wine = load_wine(spark, root)
    path, _ = pb.apply_and_publish(wine, lb.repair_duplicate_groups(wine), "text_search", _out(spark, out, "apply_label_changes"))
    return spark.read.parquet(path)


def apply_tag_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The catalogue with the tag fill applied, published as a new snapshot."""
    wine = load_wine(spark, root)
    syn, exc = _vocab_tables(spark, root)
    changes = tp.fill_tags(wine, syn, exc)
    path, _ = pb.apply_and_publish(wine, changes, "pairing", _out(spark, out, "apply_tag_changes"))
    return spark.read.parquet(path)


def enrich_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both derived columns backfilled in one run, published as a new snapshot."""
    syn, exc = _vocab_tables(spark, root)
    path, _ = pb.enrich_and_publish(load_wine(spark, root), syn, exc, _out(spark, out, "enrich_catalogue"))
    return spark.read.parquet(path)


def run_summary_enrich_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What a full backfill selected, wrote and left empty per derived column; publishes the catalogue too."""
    syn, exc = _vocab_tables(spark, root)
    path, _ = pb.enrich_and_publish(load_wine(spark, root), syn, exc, _out(spark, out, "enrich_catalogue"))
    return spark.read.parquet(pb.report_path(path))


def publish_by_id_range(spark: SparkSession, root: str, workers: int = 4, out: str | None = None) -> DataFrame:
    """The catalogue published in one id range per worker; returns what each range holds."""
    return pb.publish_by_id_range(load_wine(spark, root), _out(spark, out, "publish_by_id_range"), workers)[1]


def refresh_after_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The change feed merged, then labels and tags refilled; one published snapshot."""
    syn, exc = _vocab_tables(spark, root)
    path, _ = pb.refresh_and_publish(
        load_wine(spark, root), load(spark, root, "wine_updates"), syn, exc, _out(spark, out, "refresh_after_updates")
    )
    return spark.read.parquet(path)


def catalogue_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each entry's source values, with the time it held."""
    return vs.catalogue_versions(load_wine(spark, root), load(spark, root, "wine_updates"))


def export_search_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a search index must add, replace or remove once the feed is merged and labels and tags are refilled."""
    return vs.search_changes(load_wine(spark, root), load(spark, root, "wine_updates"), *_vocab_tables(spark, root))


# ---- values found in the catalogue itself -----------------------------------


def fill_missing_producers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A producer for each row without one whose name begins with a known one; publishes the catalogue with them."""
    wine = load_wine(spark, root)
    found = staged(sg.missing_producers(wine), "missing-producers")
    changes = found.select("id", F.col("winery_name").alias("after"))
    pb.apply_and_publish(wine, changes, "winery_name", _out(spark, out, "fill_missing_producers"))
    return found


def suggest_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """A canonical tag for each unmapped tag, judged by the wines that have both."""
    return sg.suggest_synonyms(load_wine(spark, root), *_vocab_tables(spark, root))


def suggest_missing_tags(spark: SparkSession, root: str) -> DataFrame:
    """Three food tags for every wine without any, and for tagged wines held out to judge them."""
    return sg.suggest_tags(load_wine(spark, root), *_vocab_tables(spark, root))


# ---- resumable fills --------------------------------------------------------

LABEL_CHANGE_SCHEMA = "id bigint, after string"
TAG_CHANGE_SCHEMA = "id bigint, tags array<string>, after string"


def resume_fill_labels(spark: SparkSession, root: str, progress: str, batches: int = 8) -> DataFrame:
    """Continue a label fill after the last id committed under ``progress``; returns this run's rows."""
    paths = rs.run_batched(spark, load_wine(spark, root), lb.fill_labels, progress, batches)
    return rs.read_batches(spark, paths, LABEL_CHANGE_SCHEMA)


def resume_fill_tags(spark: SparkSession, root: str, progress: str, batches: int = 8) -> DataFrame:
    """Continue a tag fill after the last id committed under ``progress``; returns this run's rows."""
    syn, exc = _vocab_tables(spark, root)
    paths = rs.run_batched(spark, load_wine(spark, root), tp.range_fill(syn, exc), progress, batches)
    return rs.read_batches(spark, paths, TAG_CHANGE_SCHEMA)


def resume_enrich_catalogue(spark: SparkSession, root: str, progress: str, out: str | None = None) -> DataFrame:
    """Finish a stopped label and tag backfill and publish the catalogue with all of its values."""
    syn, exc = _vocab_tables(spark, root)
    path, _ = pb.resume_enrich_and_publish(load_wine(spark, root), syn, exc, progress, _out(spark, out, "resume_enrich_catalogue"))
    return spark.read.parquet(path)


# ---- label history -----------------------------------------------------------


def label_history(spark: SparkSession, root: str) -> DataFrame:
    """Each label an entry carried across published snapshots, with the run that set it."""
    return hs.label_history(load(spark, root, "label_runs"), load(spark, root, "label_snapshots"))


def undo_label_run(spark: SparkSession, root: str) -> DataFrame:
    """The labels that the latest published run replaced, for entries not relabelled since."""
    return hs.undo_last_run(load_wine(spark, root), load(spark, root, "label_runs"), load(spark, root, "label_snapshots"))


def relabel_after_updates(spark: SparkSession, root: str, counts: str | None = None) -> DataFrame:
    """Every label that the change feed makes outdated, on untouched entries too.

    ``counts`` is the folder where ``update_name_counts`` keeps the catalogue's counts.
    """
    wine = load_wine(spark, root)
    return hs.relabel_after_updates(wine, load(spark, root, "wine_updates"), counts and nc.stored_counts(wine, counts))


def update_name_counts(spark: SparkSession, root: str, counts: str | None = None) -> DataFrame:
    """Rows per preferred name before and after the change feed, stored in the folder ``counts`` for the next run."""
    store = _out(spark, counts, "name_counts")
    return nc.update_counts(load_wine(spark, root), load(spark, root, "wine_updates"), store)


def publish_label_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The catalogue with every label rebuilt, published with a run report."""
    path, _ = pb.rebuild_and_publish(load_wine(spark, root), _out(spark, out, "publish_label_rebuild"))
    return spark.read.parquet(path)


def merge_duplicate_wines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One wine per duplicate cluster; the map from old to merged ids is written to ``out/id_map``."""
    wines, ids = mt.merge_duplicates(load_wine(spark, root), tg.load_vocabulary(*_vocab_tables(spark, root)))
    snap.write_table(ids, f"{_out(spark, out, 'merge_duplicate_wines')}/id_map")
    return wines


# ---- sketches, fuzzy names, clusters and matching --------------------------

HEAVY_PHI = 0.001


def approx_distinct_ws_names(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a preferred name and an estimate of distinct preferred names."""
    return sk.approx_distinct(load_wine(spark, root), "ws_name")


def approx_heavy_ws_names(spark: SparkSession, root: str, phi: float = HEAVY_PHI) -> DataFrame:
    """Preferred names each held by at least ``phi`` of the named rows, with counts."""
    return sk.heavy_hitters(load_wine(spark, root), "ws_name", phi)


def fuzzy_duplicate_ws_names(spark: SparkSession, root: str) -> DataFrame:
    """Preferred names that collide once case, spacing and accents are ignored."""
    return dup.fuzzy_duplicates(load_wine(spark, root), "ws_name")


def duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Rows grouped transitively through shared page addresses or names."""
    return mt.duplicate_clusters(load_wine(spark, root))


def near_duplicate_labels(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of one producer whose preferred labels nearly, but not exactly, match."""
    return mt.near_duplicate_labels(load_wine(spark, root))


def match_new_entries(spark: SparkSession, root: str) -> DataFrame:
    """For each entry the change feed adds, the catalogue row with the most similar label."""
    return mt.match_new_entries(load_wine(spark, root), load(spark, root, "wine_updates"))


def duplicate_match_model(spark: SparkSession, root: str) -> DataFrame:
    """Same-wine probability for held-out reviewer pairs, from a model trained on the rest."""
    return mt.match_model(load_wine(spark, root), load(spark, root, "wine_match_labels"))
