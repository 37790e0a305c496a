"""Drop boilerplate lines: those that a large share of a site's pages repeat.

A menu or cookie notice is frequent on its own site but may be rare in the
whole crawl, so a line is judged by the share of its host's pages that hold
it, not by its global count.

Near copies of one page share lines too. A page that would lose most of its
words therefore stays whole, so that a later step can keep one of the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.tables import free_name, read, text_or_empty
from cuvee.session import staged

# A line that is surely on more than this share of a host's pages is boilerplate. Lines that
# whole sites repeat can be on as few as 2 % of the pages, so the limit lies well below that.
MAX_RATIO = 0.005
# So many standard deviations a count must lie above its expected value to be no chance.
CERTAINTY = 4.0


def _line_key(line: Column) -> Column:
    """Lines are compared without outer blanks; 0 marks a blank line."""
    t = F.trim(line)
    return F.when(t == "", F.lit(0).cast("bigint")).otherwise(F.xxhash64(t))


def page_limit(pages: Column, max_ratio: float = MAX_RATIO) -> Column:
    """A line on more pages of a host than this is boilerplate, for a host of any size.

    It is the count that a line with a true share of ``max_ratio`` hardly ever
    exceeds, plus one page, as a line on a single page repeats nothing. The
    share it stands for falls from 2 of 3 pages to ``max_ratio`` on huge hosts.
    """
    expected = max_ratio * pages
    return 1 + expected + CERTAINTY * F.sqrt(expected)


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


def boilerplate_lines(df: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO) -> DataFrame:
    """``(host, lines)``: per host, the keys of its boilerplate lines.

    Pages with the same text count once: what only copies of one page share is
    no boilerplate, and removing copies is another step's work. Counts are
    summed within each task before the shuffle, so neither a large host nor a
    line on all its pages piles up. A host has at most (mean lines per page /
    ``max_ratio``) such lines, so each array is bounded.
    """
    pages = df.select(
        F.col(host).alias("host"), F.xxhash64(text_or_empty(text)).alias("page"), F.split(F.col(text), "\n").alias("text")
    )
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    lines = pages.select("host", "page", F.explode(F.transform("text", _line_key)).alias("line")).where("line <> 0").distinct()
    counts = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counts = counts.withColumnRenamed("host", "line_host")
    common = counts.join(totals, F.col("line_host").eqNullSafe(F.col("host")))
    common = common.where(F.col("n") > page_limit(F.col("pages"), max_ratio))
    return common.groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def drop_boilerplate(
    df: DataFrame,
    host: str = "source",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    dropped: str | None = None,
) -> DataFrame:
    """``df`` with boilerplate lines removed from ``text``; every row and column stays.

    Pages with a null host form a site of their own. Null texts stay null;
    blank lines stay, and so do pages that are mostly boilerplate. ``dropped`` names a column for the number of removed
    lines. The texts move only if the boilerplate table outgrows a broadcast.
    """
    found = staged(boilerplate_lines(df, host, text, max_ratio), "boilerplate")
    h, lines = free_name(df, "boilerplate_host"), free_name(df, "boilerplate_lines")
    joined = df.join(found.select(F.col("host").alias(h), F.col("lines").alias(lines)), df[host].eqNullSafe(F.col(h)), "left")
    rest, cut = free_name(df, "boilerplate_rest"), free_name(df, "boilerplate_cut")
    parts = F.split(F.col(text), "\n")
    kept = F.filter(parts, lambda x: ~F.array_contains(F.col(lines), _line_key(x)))
    joined = joined.withColumn(rest, F.when(F.col(lines).isNotNull(), kept))
    some = F.size(rest) < F.size(parts)
    joined = joined.withColumn(cut, F.when(some, 2 * _words(F.array_join(rest, "\n")) >= _words(F.col(text))).otherwise(False))
    clean = F.when(F.col(cut), F.array_join(rest, "\n")).otherwise(F.col(text))
    columns = [clean.alias(c) if c == text else F.col(f"`{c}`") for c in df.columns]
    if dropped is not None:
        columns.append(F.when(F.col(cut), F.size(parts) - F.size(rest)).otherwise(0).alias(dropped))
    return joined.select(columns)


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the boilerplate of its source, with the number of lines dropped."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, dropped="lines_dropped")
