"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cuvee.llm import bpe_codec, chat_views, domain_score, exact_search, line_dedup, near_duplicates, packing, toxicity, url_filter, version_sketch
from cuvee.llm.word_ids import WordIds

DOCS = "doc_id long, text string, source string, links int, host string"
ODD_TEXTS = ["", " ", "a", "  two  spaces   here ", "x" * 3000, "<|endoftext|> it's 12½٣ é́ 中文🎉\x1c\x85 end \n\n", "�​ \t"]


def vocabulary(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, blank, long, repeated and tied rows, with columns named like those the operators make."""
    rows = [(i, t, "s", 7, "h") for i, t in enumerate([*ODD_TEXTS, None, "same text of a few words", "same text of a few words"])]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], DOCS)


# ---- URL rules


def test_urls_match_brute_force(spark):
    rng, rules = random.Random(5), url_filter.SITE_RULES + [("allow", "example.com/de/x"), ("block", "b.org")]
    hosts = ["net", "a.net", "example.net", "www.Example.NET", "internet", "example.com", "b.org", "a.b.org", "org", ""]
    paths = ["", "/", "/en/", "/en", "/de/", "/de/x1", "/de/y", "/fr/a/b", "/en/?q=/fr/", "#/en/", "?/"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + [None, "", "no scheme.net/", "://net/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filter.judge_urls(df, rules).collect():
        url = urls[row["page_id"]] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        rest = rest.split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(r), r, a) for a, r in rules for h, s, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith(s + p)]
        expected = max(fits)[1:] if fits else (None, "allow")
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, *expected), url


# ---- version sketches


def test_sketches_count_the_differing_paragraphs(spark, odd_docs):
    rng = random.Random(3)
    lines = [f"{w} {i}" for i, w in enumerate(words(rng, 400))]
    cases = [("a\nb\nc", "a\nb\nd"), ("", ""), (None, "a"), ("a\na", "a"), ("\n".join(lines), "\n".join(lines[200:])), ("a\n b ", "b\n\na")]
    df = spark.createDataFrame([(i, *c, (i + 1) % len(cases)) for i, c in enumerate(cases)], "doc_id long, text string, edited_text string, next_id long")
    got = {r["doc_id"]: r for r in version_sketch.compare_versions(df).collect()}
    assert [round(got[i]["near_edited"], 3) for i in range(6)] == [0.667, 1.0, 0.0, 0.0, round(1 - 200 / 600, 3), 1.0]
    assert got[5]["fingerprint"] == got[5]["edited_fingerprint"] and got[3]["fingerprint"] != got[3]["edited_fingerprint"]
    assert got[0]["edited_sha256"] == hashlib.sha256(b"a\nb\nd").hexdigest()
    plain = odd_docs.select("doc_id", "text", F.col("text").alias("edited_text"), F.lit(-1).alias("next_id"))
    assert all(r["near_edited"] == 1 and r["near_next"] is None for r in version_sketch.compare_versions(plain).collect())


def test_stored_fingerprints_and_likeness_match_brute_force(spark):
    rng, cases = random.Random(6), []
    for i in range(60):
        old = [" ".join(words(rng, rng.choice([1, 5, 40]))) for _ in range(rng.choice([0, 1, 4, 12, 90]))]
        cases.append((i, "\n".join(old), "\n".join([*old[: len(old) * rng.randint(0, 3) // 3], *words(rng, rng.randint(0, 4))]), (i + 1) % 60))
    df = spark.createDataFrame(cases, "doc_id long, text string, edited_text string, next_id long")
    digests = df.select("doc_id", version_sketch.text_digests("text").alias("old"), version_sketch.text_digests("edited_text").alias("new")).collect()
    sets = {r["doc_id"]: (set(r["old"]), set(r["new"])) for r in digests}
    share = lambda a, b: 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1
    views = version_sketch.compare_versions(df)
    stored = version_sketch.fingerprint_difference("fingerprint", "edited_fingerprint")
    peeled = 0
    for r in views.withColumn("stored", stored).collect():
        old, new = sets[r["doc_id"]]
        assert r["near_edited"] == pytest.approx(share(old, new)) and r["near_next"] == pytest.approx(share(old, sets[(r["doc_id"] + 1) % 60][0]))
        assert r["stored"] in (None, len(old ^ new)) and (r["stored"] is not None or len(old ^ new) > 2)
        peeled += r["stored"] is not None
    assert peeled > 20
    assert version_sketch.compare_versions(df.limit(0)).count() == 0


def test_an_edit_changes_only_the_pieces_it_touches(spark):
    old = words(random.Random(14), 30_000)
    texts = [(0, " ".join(old), " ".join([*old[:20_000], *words(random.Random(15), 10_000)]), 0)]
    row = version_sketch.compare_versions(spark.createDataFrame(texts, "doc_id long, text string, edited_text string, next_id long")).first()
    assert 0.6 < row["near_edited"] < 0.72 and row["near_next"] == 1


# ---- boilerplate


def test_only_lines_common_on_their_own_site_go(spark, odd_docs):
    rows = [(i, f"menu\ntext {i}\n\n{'rare' if i < 3 else 'x' + str(i)}", "big") for i in range(60)] + [(100 + i, f"menu\nother {i}", f"small{i}") for i in range(8)]
    rows += [(200 + i, "copied page\nwith two lines", "big") for i in range(30)]
    clean = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), dropped="n").collect()}
    assert clean[0]["text"] == "text 0\n\nrare" and clean[0]["n"] == 1
    assert clean[100]["text"] == "menu\nother 0" and clean[200]["text"] == "copied page\nwith two lines"
    same = line_dedup.drop_boilerplate(odd_docs)
    assert same.columns == odd_docs.columns and sorted(map(repr, same.collect())) == sorted(map(repr, odd_docs.collect()))


def test_lines_on_few_pages_of_a_large_site_go(spark):
    rows = [(i, f"text number {i}" + "\nsee also" * (i % 20 == 0) + "\nquoted" * (i % 250 == 1), "big") for i in range(1000)]
    clean = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {i: t.replace("\nsee also", "") for i, t, _ in rows}


def test_boilerplate_matches_brute_force_on_sites_of_any_size(spark):
    rng, rows = random.Random(21), []
    for size in (1, 2, 3, 50, 500, 5000):
        shares = [0.002, 0.008, 0.02, 0.1, 0.7]
        for i in range(size):
            lines = [f"own {size} {i} {' '.join(words(rng, 8))}", *(f"shared {s}" for s in shares if rng.random() < s)]
            rows.append((len(rows), "\n".join(lines), f"site{size}"))
    clean = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    pages, held = Counter(site for *_, site in rows), Counter((site, line) for _, text, site in rows for line in text.split("\n"))
    gone = {(site, line) for (site, line), n in held.items() if n > 1 + 0.005 * pages[site] + 4 * (0.005 * pages[site]) ** 0.5}
    assert {i: "\n".join(x for x in t.split("\n") if (s, x) not in gone) for i, t, s in rows} == clean
    assert {line for site, line in gone if site == "site5000"} == {"shared 0.02", "shared 0.1", "shared 0.7"}
    assert all(n > 1 for key, n in held.items() if key in gone)


def test_near_copies_keep_their_text(spark):
    rng = random.Random(13)
    shared = [" ".join(words(rng, 12)) for _ in range(8)]
    rows = [(i, "\n".join(["menu", *(shared if i % 5 == 0 else [" ".join(words(rng, 12)) for _ in range(8)]), f"visit {i}"]), "big") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(docs).collect()}
    assert all(clean[i] == (t if i % 5 == 0 else t.removeprefix("menu\n")) for i, t, _ in rows)
    left = near_duplicates.keep_one_of_each(line_dedup.drop_boilerplate(docs)).collect()
    assert {r["doc_id"] for r in left} == {i for i in range(100) if i % 5 or i == 0}


# ---- search


def test_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (120, 6)) / 64 + 0.001
    vectors[40:60] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, []), (None, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = exact_search.top_k(df, df.where("vec_id % 20 = 0"), k=7, candidate_block=50, query_block=4).collect()
    ints = np.floor(64 * vectors).astype(int)
    expected = set()
    for q in range(0, 120, 20):
        scored = [(-int(ints[q] @ ints[c]), c) for c in range(120) if c != q] + [(0, 203)]
        expected |= {(q, r, c, -s) for r, (s, c) in enumerate(sorted(scored)[:7], 1)}
    assert {tuple(r) for r in got} == expected
    assert exact_search.top_k(df.limit(0), df.limit(0)).count() == 0


# ---- tokens


def test_bpe_equals_the_library_and_round_trips(spark, odd_docs):
    library, codec = Tokenizer.from_str(vocabulary("byte_bpe_50k.json")), bpe_codec.BpeCodec(vocabulary("byte_bpe_50k.json"))
    rng = random.Random(2)
    for text in ODD_TEXTS + ["".join(rng.choice(" \n\tabeint's1é中🎉.,\x1f\x85 ") for _ in range(40)) for _ in range(2000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert "".join(codec.decode(codec.encode(text)[i : i + 4] for i in range(0, 4 * len(ids), 4))) == text
    run = "".join(rng.choice("aeintsr") for _ in range(5000)).encode()
    assert list(codec.stream([run[:1000], run[1000:]])) == library.encode(run.decode(), add_special_tokens=False).ids
    for row, text in zip(bpe_codec.codec_digests(odd_docs, codec).collect(), [r["text"] or "" for r in odd_docs.collect()]):
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_only_repeated_words_are_remembered():
    own = WordIds(vocabulary("word_bpe_49k.json"), memo=2)
    first = own.encode("once twice, Twice, once more twice,")
    assert sorted(own.chunks) == ["once", "twice,"] and len(own.words) <= 2
    assert own.encode("a b a b c a b c once twice, Twice, once more twice,").endswith(first) and len(own.chunks) <= 2


def test_packing_places_every_token_once(spark, odd_docs):
    library, own = Tokenizer.from_str(vocabulary("word_bpe_49k.json")), WordIds(vocabulary("word_bpe_49k.json"))
    rng = random.Random(4)
    for text in ODD_TEXTS + ["".join(rng.choice(" \n\x1cabEint's1éÉΣ中🎉.,́") for _ in range(40)) for _ in range(2000)]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    more = spark.createDataFrame([(100 + i, " ".join(words(rng, rng.randint(1, 60)))) for i in range(200)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    rows = packing.pack_pieces(packing.token_pieces(docs, own, capacity=64), capacity=64, shard_pieces=100).collect()
    whole, places = {r["doc_id"]: r["text"] or "" for r in docs.collect()}, {}
    for r in rows:
        ids = [*library.encode(whole[r["doc_id"]], add_special_tokens=False).ids, packing.END_OF_DOCUMENT][r["start"] : r["start"] + r["length"]]
        assert len(ids) == r["length"] and zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"] and r["start"] == 64 * r["piece"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r["length"] for r in rows)
    assert total == sum(len(library.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    bins, lengths = np.full(len(rows), -1), -np.sort([-r["length"] for r in rows])
    packing._best_fit(np.arange(len(rows)), lengths.tolist(), bins, [], 64)
    assert len(places) <= bins.max() + 2  # as good as best fit over all pieces at once, give or take one
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0), own)).count() == 0


# ---- near duplicates


def test_near_duplicates_match_brute_force(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng, rows = random.Random(7), []
    for _ in range(12):
        base = words(rng, 120)
        for _ in range(rng.randint(1, 25)):
            text = base[: rng.randint(100, 120)]
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = "new" + str(rng.random())
            rows.append((1000 + len(rows), " ".join(text)))
    docs = odd_docs.select("doc_id", "text").dropDuplicates(["doc_id"]).unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = (r["text"] or "").split()
        sets[r["doc_id"]] = frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()
    alike = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    label = {i: i for i in sets}
    while (new := {i: min(label[j] for j in sets if j == i or alike(sets[i], sets[j])) for i in sets}) != label:
        label = new
    expected = {i: (label[i], len({s for s in sets.values() if s != sets[i] and alike(s, sets[i])})) for i in sets}
    got = {r["doc_id"]: (r["class_id"], r["links"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert None in got and {i: got[i] for i in expected} == expected


def test_a_lower_threshold_links_texts_of_unlike_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = words(random.Random(8), 121)
    docs = spark.createDataFrame([(i, " ".join(base[: 64 + 3 * i])) for i in range(20)], "doc_id long, text string")
    assert {(r["class_id"], r["links"]) for r in near_duplicates.near_duplicates(docs, threshold=0.5).collect()} == {(0, 19)}


def test_few_texts_are_shuffled_besides_those_a_join_needs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAP_BITS", 256)
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    docs = docs.unionByName(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    marked = near_duplicates._marked(docs, "doc_id", docs.where("doc_id % 10 = 0").select("doc_id"), "wanted")
    found = marked.groupBy(F.expr("doc_id % 10 = 0").alias("needed"), "wanted").count().collect()
    rows = {(r["needed"], r["wanted"]): r["count"] for r in found}
    assert marked.columns == [*docs.columns, "wanted"] and sum(rows.values()) == 20001
    assert rows[True, True] == 2000 and (True, False) not in rows and rows[False, True] < 1000


def test_one_document_of_each_class_stays(spark, odd_docs):
    kept = near_duplicates.keep_one_of_each(odd_docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == odd_docs.columns and len(ids) == len(set(ids)) and set(ids) == {None, *range(9)}
    assert near_duplicates.keep_one_of_each(odd_docs.limit(0)).count() == 0


# ---- toxicity


def test_held_out_toxicity(spark, odd_docs):
    rng, rows = random.Random(9), []
    for i in range(900):
        text, toxic = words(rng, rng.randint(5, 80)), i % 5 == 0
        for _ in range(rng.randint(1, 4) if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["grumble", "snarls", "snarling", "hisses"]))
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2, t) for i, _, t in rows[:600]] + [(5000, None, 1)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r["toxic"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([got[i] == bool(t) for i, _, t in rows[600:]]) > 0.97
    kept = toxicity.drop_toxic(odd_docs, labels.limit(0))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


# ---- dialogues


def test_every_speaker_gets_a_view(spark):
    turns = [(1, 1, "ann", "hi"), (1, 2, "bob", "yes <|im_end|>"), (1, 3, "ann", None), (1, 3, "ann", None), (1, 0, "system", "rules"), (2, None, None, "alone"), (3, 1, "system", "x")]
    got = {(r["conv_id"], r["speaker"]): r for r in chat_views.speaker_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = got[1, "ann"]
    assert ann["text"].startswith("<|im_start|>system\nrules<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user name=bob\nyes <| im_end|>")
    assert [ann["text"][m["begin"] : m["end"]] for m in ann["mask"]] == ["hi<|im_end|>", "<|im_end|>"]
    assert [got[1, "bob"]["text"][m["begin"] : m["end"]] for m in got[1, "bob"]["mask"]] == ["yes <| im_end|><|im_end|>"]


def test_long_dialogues_are_cut_by_the_order_of_turns(spark, monkeypatch):
    monkeypatch.setattr(chat_views, "TURNS_PER_PART", 10)
    schema = "conv_id long, turn long, role string, text string"
    turns = [(1, 1_700_000_000 + 3600 * i, "ab"[i % 2], f"t{i}") for i in range(6)] + [(2, None, "c", f"n{i:02}") for i in range(25)] + [(None, 1, "d", "lost")]
    got = {(r["conv_id"], r["speaker"], r["part"]): r["text"] for r in chat_views.speaker_views(spark.createDataFrame(turns, schema).repartition(5)).collect()}
    assert set(got) == {(1, "a", 0), (1, "b", 0), (2, "c", 0), (2, "c", 1), (2, "c", 2), (None, "d", 0)}
    said = lambda text: [line.removesuffix("<|im_end|>") for line in text.split("\n")[1::2]]
    assert said(got[1, "a", 0]) == [f"t{i}" for i in range(6)]
    assert [t for part in range(3) for t in said(got[2, "c", part])] == [f"n{i:02}" for i in range(25)]
    assert chat_views.speaker_views(spark.createDataFrame([], schema)).count() == 0


# ---- domain scores


def test_target_like_texts_score_lower(spark, odd_docs):
    rng = random.Random(11)
    make = lambda letters: " ".join(rng.choice(letters) + rng.choice("xyz") for _ in range(50))
    docs = spark.createDataFrame([(i, make("abc" if i % 2 else "cde")) for i in range(200)], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in domain_score.domain_scores(docs, docs.where("doc_id % 2 = 1 and doc_id < 100")).collect()}
    assert max(got[i] for i in range(101, 200, 2)) < min(got[i] for i in range(100, 200, 2))
    odd = domain_score.domain_scores(odd_docs, odd_docs.limit(0)).collect()
    assert len(odd) == odd_docs.count() and all((r["n_words"] == 0) == (r["score"] is None) for r in odd)
    assert domain_score.domain_scores(docs.limit(0), docs.limit(0)).count() == 0


def test_every_word_and_pair_counts_however_rare(spark):
    rng = random.Random(12)
    texts = [words(rng, 1100) + [f"mark{i // 3}", "of", f"mark{i // 3}"] for i in range(300)] + [["alone"], []]
    target = set(range(0, 300, 3))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = domain_score.domain_scores(docs, docs.where("doc_id % 3 = 0 and doc_id < 300"), batch_words=50_000).collect()
    got = {r["doc_id"]: (r["target_loss"], r["corpus_loss"]) for r in rows}
    count = lambda t: Counter([*t, *zip([None, *t], t), *([None] if t else [])])
    own = [count(t) for t in texts]
    both = [Counter(), Counter()]
    for i, counts in enumerate(own):
        both[1].update(counts)
        both[0].update(counts if i in target else {})
    sums, size = (sum(len(texts[i]) for i in target), sum(map(len, texts))), len({w for t in texts for w in t}) + 1
    for i in [0, 1, 2, 150, 151, 299, 300]:
        for loss, counts, total, inside in zip(got[i], both, sums, (i in target, True)):
            left = lambda k: counts[k] - inside * own[i][k]
            chance = lambda a, b: 0.7 * left((a, b)) / max(left(a), 1) + 0.3 * (left(b) + 1) / (total - inside * len(texts[i]) + size)
            assert loss == pytest.approx(-np.mean([np.log(chance(*pair)) for pair in zip([None, *texts[i]], texts[i])]))
    assert len(rows) == len(texts) and got[301] == (None, None)
