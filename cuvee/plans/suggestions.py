"""Values the catalogue lacks, found in what it holds: producers, food tags, and synonyms for unmapped tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions import tags as tg
from cuvee.functions import text as tx
from cuvee.plans import tags as tp
from cuvee.session import staged

# Tags suggested per wine.
SUGGESTED = 3
# A word's tag rates are mixed with those of so many average wines, so rare words say little.
PRIOR_WINES = 20.0
# So many standard errors are taken off a rate, or words would win by chance.
CAUTION = 2.0


def known_producers(wine: DataFrame) -> DataFrame:
    """``(key, producer)``: each folded producer name with its most frequent spelling, ties to the last.

    Names are folded once per spelling, not per row.
    """
    spellings = wine.where(~tx.is_blank("winery_name")).groupBy(tx.norm("winery_name").alias("producer")).agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.select(tx.fold("producer").alias("key"), "producer", "n").where(~tx.is_blank("key"))
    return keyed.groupBy("key").agg(F.max_by("producer", F.struct("n", "producer")).alias("producer"))


def missing_producers(wine: DataFrame) -> DataFrame:
    """``(id, winery_name, found_in)``: a producer for each row without one whose names begin with a known one.

    ``ws_name`` is looked at before ``name``, and the longest producer counts.
    Each name is cut after every word, as far as known producers reach, and the
    pieces are looked up by equality.
    """
    known = staged(known_producers(wine), "producers")
    longest = known.agg(F.max(F.size(F.split("key", " ")))).first()[0] or 0
    texts = wine.where(tx.is_blank("winery_name")).select("id", tx.fold("ws_name").alias("ws_name"), tx.fold("name").alias("name"))
    sources = F.array(*[F.struct(F.lit(c).alias("found_in"), F.split(c, " ").alias("words")) for c in ("ws_name", "name")])
    words = texts.select("id", F.inline(sources)).where("words is not null")
    starts = F.transform(F.sequence(F.lit(1), F.least(F.size("words"), F.lit(max(longest, 1)))), lambda n: F.array_join(F.slice("words", 1, n), " "))
    found = words.select("id", "found_in", F.explode(starts).alias("key")).join(known, "key")
    # 'ws_name' sorts after 'name'.
    best = found.groupBy("id").agg(F.max_by(F.struct("producer", "found_in"), F.struct("found_in", F.length("key"))).alias("best"))
    return best.select("id", F.col("best.producer").alias("winery_name"), "best.found_in")


def suggest_synonyms(wine: DataFrame, synonyms: DataFrame, exclusions: DataFrame) -> DataFrame:
    """``(tag_key, target, n_wines, n_both, similarity)``: the canonical tag that best matches each unmapped one.

    A tag of the list column and a canonical tag are alike when the same wines
    have them, the latter in the single-tag column: ``similarity`` is the share
    of wines with both among those with either. Ties go to the target listed
    first. A row holds one single tag at most, so its pairs grow with its list
    only, and they are counted before they are shuffled.
    """
    vocab = tg.load_vocabulary(synonyms, exclusions)
    excluded = tg.exclusion_keys(exclusions)
    targets = synonyms.groupBy(tg.tag_key("target").alias("key")).agg(F.min("seq").alias("seq"), F.min_by(tx.norm("target"), "seq").alias("target"))
    mapped = synonyms.select(tg.tag_key("source").alias("key")).unionByName(targets.select("key")).unionByName(excluded)

    single = F.when(~tx.is_blank("ws_paring"), F.lower(tg.canonical("ws_paring", vocab))).alias("key")
    rows = wine.select(single, F.array_distinct(F.transform(tg.split_list("vv_parings"), tg.tag_key)).alias("tags"))
    held = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n_target"))
    pairs = rows.select("key", F.explode("tags").alias("tag_key")).groupBy("tag_key", "key").agg(F.count(F.lit(1)).alias("n_both"))
    pairs = staged(pairs.join(mapped.withColumnRenamed("key", "tag_key"), "tag_key", "left_anti"), "tag-pairs")
    sizes = pairs.groupBy("tag_key").agg(F.sum("n_both").alias("n_wines"))

    shared = pairs.join(targets.join(excluded, "key", "left_anti"), "key").join(held, "key").join(sizes, "tag_key")
    scored = shared.withColumn("similarity", F.col("n_both") / (F.col("n_wines") + F.col("n_target") - F.col("n_both")))
    best = F.max_by(F.struct("target", "n_wines", "n_both", "similarity"), F.struct("similarity", -F.col("seq"))).alias("best")
    return scored.groupBy("tag_key").agg(best).select("tag_key", "best.*")


def tags_by_word(tagged: DataFrame) -> DataFrame:
    """``(word, score, tags)``: for each word of ``tagged`` wines the tags that most surely go with it, best first.

    ``tagged`` holds ``words`` and ``tags`` of each wine; the word '' stands for
    all wines. ``score`` is the number of these tags that a wine with the word
    has at least, as far as the counts can tell.
    """
    rows = tagged.select(F.array_append("words", F.lit("")).alias("words"), "tags")
    held = rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    pairs = rows.select("words", F.explode("tags").alias("tag")).select(F.explode("words").alias("word"), "tag")
    # Counted per spelling first, which needs no sort: Spark sorts all rows to find the least of some texts.
    spelled = pairs.groupBy("word", "tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = staged(spelled.groupBy("word", F.lower("tag").alias("key")).agg(F.sum("n").alias("n_both"), F.min("tag").alias("tag")), "word-tags")
    overall = pairs.where("word = ''").select("key", (F.col("n_both") / max(tagged.count(), 1)).alias("usual"))
    size = F.col("n") + PRIOR_WINES
    rated = pairs.join(held, "word").join(overall, "key").withColumn("rate", (F.col("n_both") + PRIOR_WINES * F.col("usual")) / size)
    rated = rated.withColumn("least", F.col("rate") - CAUTION * F.sqrt(F.col("rate") * (1 - F.col("rate")) / size))
    best_first = Window.partitionBy("word").orderBy(F.desc("least"), "key")
    top = rated.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= SUGGESTED)
    return top.groupBy("word").agg(F.sum("least").alias("score"), F.sort_array(F.collect_list(F.struct("rank", "tag")))["tag"].alias("tags"))


def suggest_tags(wine: DataFrame, synonyms: DataFrame, exclusions: DataFrame) -> DataFrame:
    """``(id, tags)``: food tags for every wine without any, learned from the names of tagged wines.

    A wine gets the tags of that word of its names which tells most, or those
    of wines in general if no word tells more. Tagged wines whose id is
    divisible by 5 are not learned from; they get suggestions too, so that
    these can be compared with their own tags.
    """
    names = F.lower(tx.norm(F.concat_ws(" ", "winery_name", "name", "ws_name")))
    words = F.array_distinct(F.filter(F.split(names, " "), lambda w: w != "")).alias("words")
    lists = tp.merged(wine, synonyms, exclusions, keep=("winery_name", "name", "ws_name")).select("id", words, "tags")
    lists = staged(lists, "tagged-wines")
    told = staged(tags_by_word(lists.where("size(tags) > 0 and id % 5 <> 0")), "tags-by-word")
    general = told.where("word = ''").first()
    usual, bar = (general["tags"], general["score"]) if general else ([], 0.0)

    asking = lists.where("size(tags) = 0 or id % 5 = 0").select("id", "words")
    telling = told.where((F.col("score") > bar) & (F.size("tags") == len(usual)) & (F.col("word") != ""))
    found = asking.select("id", F.explode("words").alias("word")).join(telling, "word")
    best = found.groupBy("id").agg(F.max_by("tags", F.struct("score", "word")).alias("best"))
    default = F.array(*map(F.lit, usual)).cast("array<string>")
    return asking.select("id").join(best, "id", "left").select("id", F.coalesce("best", default).alias("tags"))
