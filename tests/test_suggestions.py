"""Producers, tags and synonyms found in the catalogue, against plain loops and held-out wines. Rows with names like 'Château' are made up for the tests."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest

from helpers import sf_dir
from cuvee.functions import tags as tg
from cuvee.plans import commands as cmd
from cuvee.plans import suggestions as sg
from cuvee.sources.catalog import WINE_SCHEMA, load, load_wine


def fold(text):
    plain = " ".join((text or "").split()).lower()
    return "".join(c for c in unicodedata.normalize("NFD", plain) if unicodedata.category(c) != "Mn")


def expected_producers(rows):
    spellings = defaultdict(Counter)
    for r in rows:
        if fold(r["winery_name"]).strip():
            spellings[fold(r["winery_name"])][" ".join(r["winery_name"].split())] += 1
    out = set()
    for r in rows:
        for column in ("ws_name", "name") if not (r["winery_name"] or "").strip() else ():
            text = fold(r[column])
            named = [text[:i] for i in range(len(text), 0, -1) if (text + " ")[i] == " " and text[:i] in spellings]
            if named:
                out.add((r["id"], max(spellings[named[0]].items(), key=lambda s: (s[1], s[0]))[0], column))
                break
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_producers_are_written_into_the_catalogue(spark, folder, tmp_path):
    wine = load_wine(spark, sf_dir(folder))
    got = [tuple(r) for r in cmd.fill_missing_producers(spark, sf_dir(folder), str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_producers(wine.collect())
    filled = spark.read.parquet(next(str(p.parent) for p in tmp_path.rglob("*.parquet")))
    names = {i: producer for i, producer, _ in got}
    assert {tuple(r) for r in filled.select(wine.columns).collect()} == {(r["id"], names.get(r["id"], r["winery_name"]), *r[2:]) for r in wine.collect()}
    assert sg.missing_producers(filled).count() == 0


def test_the_longest_producer_counts_in_any_spelling(spark):
    names = [("Château  Noir", None, None), ("Chateau Noir", None, None), ("chateau", None, None), ("CHATEAU", None, None), (" ", "CHÂTEAU noir Brut", None)]
    names += [(None, "Chateaux Noir", "château rosé"), (None, None, "Chateau Noir"), ("", "new", None), (None, "chateau", "Chateau Noir")]
    wine = spark.createDataFrame([(i, w, n, ws, *[None] * 6) for i, (w, ws, n) in enumerate(names)], WINE_SCHEMA)
    want = {(4, "Château Noir", "ws_name"), (5, "chateau", "name"), (6, "Château Noir", "name"), (8, "chateau", "ws_name")}
    assert {tuple(r) for r in sg.missing_producers(wine).collect()} == want == expected_producers(wine.collect())
    assert sg.missing_producers(wine.where("winery_name is null")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_synonyms_are_suggested_by_shared_wines(spark, folder):
    root = sf_dir(folder)
    wine, synonyms, exclusions = (load(spark, root, t) for t in ("wine", "pairing_synonyms", "pairing_exclusions"))
    key = lambda t: " ".join(t.split()).lower()
    entries = sorted(synonyms.collect(), key=lambda r: r["seq"])
    mapping, targets = {}, {}
    for r in entries:
        mapping.setdefault(key(r["source"]), " ".join(r["target"].split()))
        targets.setdefault(key(r["target"]), (r["seq"], " ".join(r["target"].split())))
    excluded = {key(r["tag"]) for r in exclusions.collect()}
    unmapped, single = defaultdict(set), defaultdict(set)
    for r in wine.select("id", "ws_paring", tg.split_list("vv_parings").alias("tags")).collect():
        for t in {key(t) for t in r["tags"]} - set(mapping) - set(targets) - excluded:
            unmapped[t].add(r["id"])
        if (r["ws_paring"] or "").strip():
            single[key(mapping.get(key(r["ws_paring"]), r["ws_paring"]))].add(r["id"])
    want = set()
    for t, wines in unmapped.items():
        scores = [(len(wines & single[c]) / len(wines | single[c]), -seq, name, len(wines & single[c])) for c, (seq, name) in targets.items() if c not in excluded and wines & single[c]]
        if scores:
            similarity, _, name, both = max(scores)
            want.add((t, name, len(wines), both, similarity))
    got = [tuple(r) for r in sg.suggest_synonyms(wine, synonyms, exclusions).collect()]
    assert len(got) == len(want) and set(got) == want and want


def share_found(suggested, own):
    """The share of suggested tags that the wines hold, and that of the tags most common among those learned from."""
    common = Counter(t.lower() for i, tags in own.items() if i % 5 for t in tags).most_common(3)
    held = {i: {t.lower() for t in tags} for i, tags in own.items() if tags and i % 5 == 0}
    hits = sum(t.lower() in tags for i, tags in held.items() for t in suggested[i])
    return hits / 3 / len(held), sum(t in tags for tags in held.values() for t, _ in common) / 3 / len(held)


def test_suggested_tags_are_as_good_as_the_most_common_ones(spark):
    root = sf_dir("sf0.01")
    wine, *vocabulary = (load(spark, root, t) for t in ("wine", "pairing_synonyms", "pairing_exclusions"))
    own = {r["id"]: r["tags"] for r in cmd.merge_tags(spark, root).select("id", "tags").collect()}
    rows = sg.suggest_tags(wine, *vocabulary).collect()
    suggested = {r["id"]: r["tags"] for r in rows}
    assert len(rows) == len(suggested) and set(suggested) == {i for i, tags in own.items() if not tags or i % 5 == 0}
    learned = {t for i, tags in own.items() if i % 5 for t in tags}
    assert all(len({t.lower() for t in tags}) == 3 and learned.issuperset(tags) for tags in suggested.values())
    ours, common = share_found(suggested, own)
    assert ours >= 0.97 * common


def test_words_that_tell_the_tags_are_learned(spark):
    kinds = {"rouge": "beef, lamb, game", "blanc": "fish, crab, oyster", "doux": "cake, fruit, nuts"}
    names = [[*kinds][i % 7 % 3] for i in range(1500)]
    tags = [None if i % 11 == 0 else kinds[n] for i, n in enumerate(names)]
    wine = spark.createDataFrame([(i, "W", f"{n} {i}", *[None] * 4, t, None, None) for i, (n, t) in enumerate(zip(names, tags))], WINE_SCHEMA)
    vocabulary = [load(spark, sf_dir("sf0.001"), t).limit(0) for t in ("pairing_synonyms", "pairing_exclusions")]
    got = {r["id"]: r["tags"] for r in sg.suggest_tags(wine, *vocabulary).collect()}
    assert all(set(got[i]) == set(kinds[names[i]].split(", ")) for i in range(0, 1500, 11))
    untagged = sg.suggest_tags(wine.where("id % 11 = 0"), *vocabulary).collect()
    assert len(untagged) == 137 and all(r["tags"] == [] for r in untagged)


def test_words_and_tags_are_counted_without_a_sort(spark, monkeypatch):
    plans, staged = [], sg.staged
    monkeypatch.setattr(sg, "staged", lambda df, job: plans.append(df._jdf.queryExecution().executedPlan().toString()) or staged(df, job))
    tagged = spark.createDataFrame([(["red", "brut"], ["Beef", "Fish"]), (["red"], ["beef"])], "words array<string>, tags array<string>")
    told = {r["word"]: r["tags"] for r in sg.tags_by_word(tagged).collect()}
    assert told["red"][0] == "Beef"
    assert [line for line in plans[0].splitlines() if "Aggregate" in line][-1].strip(" +-:").startswith("HashAggregate")
