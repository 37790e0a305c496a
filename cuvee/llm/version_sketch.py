"""Fingerprints that tell which passages two versions of a document don't share.

A text becomes a set of digests, one for each short paragraph and for each piece
of a longer one. Pieces end at words chosen by their hash, so an edit changes
only the pieces it touches. The digests fill an invertible Bloom lookup sketch:
every digest is added to three cells, each holding a count, the XOR of its
digests and the XOR of their checksums. Subtracting two sketches cell by cell
cancels what the versions share. A cell left with a single digest gives it away;
removing it from its other cells frees more, until nothing is left.

The stored fingerprint is such a sketch, so small differences are found from two
fingerprints alone (:func:`fingerprint_difference`). Where it is too small to
peel empty, the comparison repeats with larger sketches: the digests are dealt
into blocks of few digests, each with a sketch of its own that grows until it
peels. The work is thus in proportion to the length of the texts. Everything is
built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.tables import text_or_empty

# Cells of the stored fingerprint; a multiple of 3.
CELLS = 24
# One word in so many ends a piece; paragraphs of up to so many words stay whole.
PIECE_WORDS = 12
# Digests of both texts that share a block, on average at most.
BLOCK_DIGESTS = 6
# Sketches tried for a block, each twice as large as the last.
ATTEMPTS = 10
PEEL_ROUNDS = 8
_POSITION_BITS = 21


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _pieces(line: Column) -> Column:
    """Hashes of a paragraph's pieces."""

    def cut(words: Column) -> Column:
        last = F.size(words) - 1
        ends = F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | (F.pmod(F.get(words, i), F.lit(PIECE_WORDS)) == 0))

        def piece(at: Column) -> Column:
            begin = lambda k: F.coalesce(F.get(at, k - 1), F.lit(-1)) + 1
            return F.transform(at, lambda end, k: F.xxhash64(F.slice(words, begin(k) + 1, end - begin(k) + 1)))

        return F.when(last < PIECE_WORDS, F.array(F.xxhash64(words))).otherwise(_let(ends, piece))

    return _let(F.transform(F.split(line, " "), lambda w: F.xxhash64(w)), cut)


def text_digests(text: str | Column) -> Column:
    """The distinct pieces of a text as 64-bit digests that include how often each occurs.

    A paragraph is a line without outer blanks; empty ones don't count. Null
    and empty texts give an empty array. A single word is never cut.
    """
    lines = F.filter(F.transform(F.split(text_or_empty(text), "\n"), lambda x: F.trim(x)), lambda x: x != "")

    def runs(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(s)), lambda i: (i < F.size(s)) & ((i == 0) | (F.get(s, i) != F.get(s, i - 1))))
        return _let(
            starts,
            lambda at: F.transform(at, lambda i, k: F.xxhash64(F.get(s, i), F.coalesce(F.get(at, k + 1), F.size(s)) - i)),
        )

    return _let(F.sort_array(F.flatten(F.transform(lines, _pieces))), runs)


def _cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), key.cast("bigint").alias("key"), check.cast("bigint").alias("check"))


def _checksum(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(0xFFFFFFFF))


def _third(cells: Column) -> Column:
    return (cells / 3).cast("int")


def _placed(key: Column, third: Column, n: Column) -> Column:
    """A digest with its checksum and its three cells, one in each third of the sketch."""
    mask = F.lit((1 << _POSITION_BITS) - 1)
    at = [F.shiftrightunsigned(key, _POSITION_BITS * t).bitwiseAND(mask) % third + third * t for t in range(3)]
    cells = [position.cast("int").alias(f"at{t}") for t, position in enumerate(at)]
    return F.struct(n.alias("n"), key.alias("key"), _checksum(key).alias("check"), *cells)


def _sketch(digests: Column, cells: Column, less: Column | None = None) -> Column:
    """The sketch of ``digests``, with those of ``less`` subtracted in the same pass."""
    third = _third(cells)

    def fill(placed: Column, t: int) -> Column:
        def add(cell: Column, x: Column) -> Column:
            return _cell(cell["n"] + x["n"], cell["key"].bitwiseXOR(x["key"]), cell["check"].bitwiseXOR(x["check"]))

        empty = _cell(F.lit(0), F.lit(0), F.lit(0))
        own = F.sequence(third * t, third * (t + 1) - 1)
        return F.transform(own, lambda i: F.aggregate(F.filter(placed, lambda x: x[f"at{t}"] == i), empty, add))

    placed = F.transform(digests, lambda x: _placed(x, third, F.lit(1)))
    if less is not None:
        placed = F.concat(placed, F.transform(less, lambda x: _placed(x, third, F.lit(-1))))
    return _let(placed, lambda p: F.concat(*[fill(p, t) for t in range(3)]))


def _written(cells: Column) -> Column:
    """A sketch as a string: count, key and checksum of each cell."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(",", c["n"], c["key"], c["check"])), " ")


def fingerprint(digests: Column) -> Column:
    """The sketch of a text as a string; equal for equal texts."""
    return _written(_sketch(digests, F.lit(CELLS)))


def _less(a: Column, b: Column) -> Column:
    """One sketch subtracted from another of the same size."""
    return F.zip_with(a, b, lambda x, y: _cell(x["n"] - y["n"], x["key"].bitwiseXOR(y["key"]), x["check"].bitwiseXOR(y["check"])))


def fingerprint_difference(a: str | Column, b: str | Column) -> Column:
    """How many digests only one of two stored fingerprints has; null if there are too many to peel."""

    def cells(written: str | Column) -> Column:
        parts = F.transform(F.split(written, " "), lambda c: F.split(c, ","))
        return F.transform(parts, lambda c: _cell(c[0], c[1], c[2]))

    return _let(_less(cells(a), cells(b)), _peel)


def _peel(cells: Column) -> Column:
    """How many digests the difference ``cells`` holds; null if they can't all be recovered."""

    empty = lambda s: F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0) & (c["check"] == 0))

    def step(state: Column, _: Column) -> Column:
        pure = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _checksum(c["key"])))
        third = _third(F.size(state["cells"]))
        single = F.transform(F.array_distinct(F.transform(pure, lambda c: F.struct(c["n"], c["key"]))), lambda c: _placed(c["key"], third, c["n"]))

        def remove(found: Column) -> Column:
            def take(cell: Column, x: Column) -> Column:
                return _cell(cell["n"] - x["n"], cell["key"].bitwiseXOR(x["key"]), cell["check"].bitwiseXOR(x["check"]))

            def without(cell: Column, i: Column) -> Column:
                return F.aggregate(F.filter(found, lambda x: (x["at0"] == i) | (x["at1"] == i) | (x["at2"] == i)), cell, take)

            left = F.struct(F.transform(state["cells"], without).alias("cells"), (state["found"] + F.size(found)).alias("found"))
            return F.when(F.size(found) == 0, state).otherwise(left)

        return F.when(empty(state), state).otherwise(_let(single, remove))

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, step, lambda s: F.when(empty(s), s["found"])
    )


def _blocks(a: Column, b: Column) -> Column:
    """The digests of both texts, dealt by their upper bits into blocks of an ``a`` and a ``b`` side."""
    total = F.size(a) + F.size(b)
    bits = F.greatest(F.ceil(F.log2(total / BLOCK_DIGESTS)), F.lit(0)).cast("int")

    def tagged(digests: Column, side: int, bits: Column) -> Column:
        block = lambda x: F.call_function("shiftrightunsigned", F.shiftrightunsigned(x, 1), 63 - bits)
        return F.transform(digests, lambda x: F.struct(block(x).alias("block"), F.lit(side).alias("side"), x.alias("key")))

    def cut(all_: Column) -> Column:
        n = F.size(all_)
        new = lambda i: (i == 0) | (F.get(all_, i)["block"] != F.get(all_, i - 1)["block"])
        starts = F.filter(F.sequence(F.lit(0), n - 1), new)
        side = lambda part, number: F.transform(F.filter(part, lambda x: x["side"] == number), lambda x: x["key"])
        both = lambda part: F.struct(side(part, 0).alias("a"), side(part, 1).alias("b"))
        runs = lambda at: F.transform(at, lambda i, k: _let(F.slice(all_, i + 1, F.coalesce(F.get(at, k + 1), n) - i), both))
        return _let(starts, runs)

    return _let(bits, lambda k: _let(F.sort_array(F.concat(tagged(a, 0, k), tagged(b, 1, k))), cut))


def _block_difference(block: Column) -> Column:
    """How many digests only one side of a block has, from sketches that grow until they peel."""

    def attempt(done: Column, k: Column) -> Column:
        cells = (3 * F.ceil((F.size(block["a"]) + F.size(block["b"])) * F.pow(F.lit(2), k) * 2 / 3) + 3).cast("int")
        found = _let(cells, lambda m: _let(_sketch(block["a"], m, less=block["b"]), _peel))
        return F.when(done.isNotNull(), done).otherwise(found)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ATTEMPTS - 1)), F.lit(None).cast("int"), attempt)


def differing_digests(a: Column, b: Column, stored: Column) -> Column:
    """How many digests only one of two texts has: ``stored``, what their fingerprints tell, or what larger sketches do."""
    larger = F.aggregate(_blocks(a, b), F.lit(0), lambda found, block: found + _block_difference(block))
    return F.coalesce(stored, larger)


def likeness(a: Column, b: Column, stored: Column) -> Column:
    """The share of digests that two texts have in common, from 0 to 1; 1 for two empty texts."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(1 - differing_digests(a, b, stored) / total)


def compare_versions(
    df: DataFrame, key: str = "doc_id", text: str = "text", edited: str = "edited_text", other: str = "next_id"
) -> DataFrame:
    """Fingerprints of each row's text and edited text, and their likeness.

    ``other`` holds the ``key`` of another row to compare with as well; the
    likeness is null where no row has that key. Only digests are moved for
    this, never texts. ``key`` must be unique; a null text counts as empty.
    """
    sides = df.select(
        F.col(key).alias("key"),
        F.col(other).alias("other"),
        F.length(text_or_empty(text)).cast("bigint").alias("n_chars"),
        F.sha2(text_or_empty(edited), 256).alias("edited_sha256"),
        text_digests(text).alias("old"),
        text_digests(edited).alias("new"),
    )
    others = sides.select(F.col("key").alias("other"), F.col("old").alias("other_digests"))
    sketched = sides.join(others, "other", "left").select(
        "*",
        fingerprint(F.col("old")).alias("fingerprint"),
        fingerprint(F.col("new")).alias("edited_fingerprint"),
        fingerprint(F.col("other_digests")).alias("other_fingerprint"),
    )
    near = lambda digests, other: likeness(F.col("old"), F.col(digests), fingerprint_difference("fingerprint", other))
    return sketched.select(
        F.col("key").alias(key),
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        near("new", "edited_fingerprint").alias("near_edited"),
        near("other_digests", "other_fingerprint").alias("near_next"),
    )
