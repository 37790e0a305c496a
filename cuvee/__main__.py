"""Command line: run one catalogue job as a dry run or for real.

    python -m cuvee JOB --root FOLDER --mode {test,run} [options]

Jobs: ``fill-labels``, ``rebuild-labels``, ``repair-groups``, ``fill-tags``,
``undo-labels``, ``enrich``, ``merge-updates``. In ``test`` mode the change set is shown
(``--limit`` rows, 1 by default) and nothing is written. In ``run`` mode the
change set (limited when ``--limit`` is given) is applied to the catalogue and
published as a new snapshot below ``--out``; a one-row run report is printed.
``enrich`` with ``--progress FOLDER`` commits its work in batches there, and
started again with the same folder continues after the last one.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from cuvee.operators import changes as ch
from cuvee.operators.duplicates import duplicate_groups, duplicate_values
from cuvee.plans import history as hs
from cuvee.plans import labels as lb
from cuvee.plans import publish as pb
from cuvee.plans import tags as tp
from cuvee.session import run_dir
from cuvee.sources.catalog import check_unique_key, load, load_wine

CHANGE_JOBS = {
    "fill-labels": "text_search",
    "rebuild-labels": "text_search",
    "repair-groups": "text_search",
    "fill-tags": "pairing",
    "undo-labels": "text_search",
}


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m cuvee", description="Catalogue label and tag backfill jobs.")
    p.add_argument("job", choices=[*CHANGE_JOBS, "enrich", "merge-updates"])
    p.add_argument("--root", required=True, help="folder holding the catalogue tables as <name>.parquet")
    p.add_argument("--mode", choices=["test", "run"], required=True, help="test: dry run; run: apply and publish")
    p.add_argument("--out", help="snapshot root for run mode (default: below spark.checkpoint.dir)")
    p.add_argument("--progress", help="enrich: folder for committed batches, to continue a stopped run")
    p.add_argument("--limit", type=int, help="first N changed rows by id (test mode default 1)")
    p.add_argument("--start-id", type=int, default=0, help="exclusive lower id bound")
    p.add_argument("--end-id", type=int, help="inclusive upper id bound")
    p.add_argument("--min-count", type=int, help="repair-groups: smallest group size")
    p.add_argument("--max-count", type=int, help="repair-groups: largest group size")
    return p.parse_args(argv)


def change_set(spark: SparkSession, args: argparse.Namespace, limit: int | None):
    wine = load_wine(spark, args.root)
    if args.job == "fill-labels":
        return ch.first_n(lb.fill_labels(wine, args.start_id, args.end_id), limit)
    if args.job == "rebuild-labels":
        return lb.rebuild_labels(wine, args.start_id, args.end_id, limit=limit)
    if args.job == "undo-labels":
        undone = hs.undo_last_run(wine, load(spark, args.root, "label_runs"), load(spark, args.root, "label_snapshots"))
        return ch.first_n(ch.key_range(undone, args.start_id, args.end_id), limit)
    if args.job == "repair-groups":
        return lb.repair_duplicate_groups(wine, args.start_id, args.end_id, args.min_count, args.max_count, limit)
    syn, exc = load(spark, args.root, "pairing_synonyms"), load(spark, args.root, "pairing_exclusions")
    rows = ch.key_range(wine, None, args.end_id)
    return ch.first_n(tp.fill_tags(rows, syn, exc, args.start_id), limit)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"cuvee-{args.job}").getOrCreate()
    if args.limit is not None and args.limit < 0:
        raise SystemExit("--limit must be >= 0")
    if args.mode == "test":
        limit = 1 if args.limit is None else args.limit
        if args.job not in CHANGE_JOBS:
            raise SystemExit(f"{args.job} has no dry run; use --mode run")
        rows = change_set(spark, args, limit).collect()
        for r in rows:
            print(json.dumps(r.asDict(), ensure_ascii=False, default=str))
        return {"shown": len(rows)}
    out = args.out or run_dir(spark, args.job)
    wine = load_wine(spark, args.root)
    check_unique_key(wine, "id", "wine")
    if args.job in CHANGE_JOBS:
        changes = change_set(spark, args, args.limit)
        path, observed = pb.apply_and_publish(wine, changes, CHANGE_JOBS[args.job], out)
        report = {"snapshot": path, "rows": observed.get("rows"), "updated": observed.get("written"), "last_id": observed.get("last_id")}
        report["scanned"] = ch.key_range(wine, args.start_id, args.end_id).count()
        if args.job == "repair-groups":
            report["groups"] = duplicate_groups(wine, min_count=args.min_count, max_count=args.max_count).count()
        if args.job == "rebuild-labels":
            report["dup_names"] = duplicate_values(wine, "ws_name").count()
    elif args.job == "enrich":
        syn, exc = load(spark, args.root, "pairing_synonyms"), load(spark, args.root, "pairing_exclusions")
        if args.progress:
            path, observed = pb.resume_enrich_and_publish(wine, syn, exc, args.progress, out)
        else:
            path, observed = pb.enrich_and_publish(wine, syn, exc, out)
        report = {"snapshot": path, **observed}
    else:
        path, observed = pb.merge_and_publish(wine, load(spark, args.root, "wine_updates"), out)
        report = {"snapshot": path, **observed}
    print(json.dumps(report, default=str))
    return report


if __name__ == "__main__":
    main()
