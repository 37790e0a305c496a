"""Whitespace, blank and label rules as Spark column expressions.

Everything here compiles to built-in expressions that run inside whole-stage
codegen, except :func:`fold`, whose accent stripping needs Unicode
decomposition and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 29 characters Python's str.split() and str.strip() treat as whitespace,
# as a Java regex class: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000. U+200B is not in it.
WS = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SOURCE_WS_NAME = "ws_name"
SOURCE_DUP = "winery+name(ws_name_dup)"
SOURCE_BLANK = "winery+name(ws_name_blank)"
SOURCE_FORCE = "winery+name(force)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Strip whitespace at both ends and collapse inner runs to one space.

    Case, accents and all other characters are kept; NULL stays NULL.
    """
    return F.trim(F.regexp_replace(_col(c), WS + "+", " "))


def strip_ws(c) -> Column:
    """Strip whitespace at both ends only, keeping inner spacing."""
    return F.regexp_replace(_col(c), r"\A" + WS + r"+|" + WS + r"+\z", "")


def is_blank(c) -> Column:
    """True when NULL, empty or whitespace only; never NULL."""
    c = _col(c)
    return c.isNull() | c.rlike(r"\A" + WS + r"*\z")


def _blank_normed(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) == F.lit("")


def compose(winery, name, null_text: str | None = None) -> Column:
    """Producer plus product name, without repeating a producer the name holds.

    First rule that applies: both blank gives NULL; a blank producer gives the
    name; a blank name gives the producer; when the lower-cased producer is a
    substring of the lower-cased name, the name; otherwise producer, space,
    name. Both inputs are normalised first. With ``null_text`` set, a NULL
    input is first replaced by that text (legacy behaviour used ``'None'``).
    """
    w_in, n_in = _col(winery), _col(name)
    if null_text is not None:
        w_in = F.coalesce(w_in, F.lit(null_text))
        n_in = F.coalesce(n_in, F.lit(null_text))
    w, n = norm(w_in), norm(n_in)
    wb, nb = _blank_normed(w), _blank_normed(n)
    return (
        F.when(wb & nb, F.lit(None).cast("string"))
        .when(wb, n)
        .when(nb, w)
        .when(F.instr(F.lower(n), F.lower(w)) > 0, n)
        .otherwise(F.concat(w, F.lit(" "), n))
    )


def preferred(ws_name, winery, name) -> Column:
    """Normalised preferred name unless blank, else :func:`compose`."""
    return F.when(~is_blank(ws_name), norm(ws_name)).otherwise(compose(winery, name))


def unique_source(ws_name, is_dup) -> Column:
    """Provenance of a uniqueness-aware label: blank first, then duplicate."""
    return (
        F.when(is_blank(ws_name), F.lit(SOURCE_BLANK))
        .when(_col(is_dup), F.lit(SOURCE_DUP))
        .otherwise(F.lit(SOURCE_WS_NAME))
    )


def unique_label(ws_name, winery, name, source) -> Column:
    """Normalised preferred name when the provenance says so, else :func:`compose`."""
    return F.when(_col(source) == F.lit(SOURCE_WS_NAME), norm(ws_name)).otherwise(compose(winery, name))


def _accent_stripper():
    """Build the accent-stripping pandas UDF.

    The UDF body is a closure that needs only the standard library and
    pandas, so Spark ships it to the Python workers by value and the workers
    do not need this package installed.
    """

    marks: dict[int, None] = {}

    def strip_marks(s: pd.Series) -> pd.Series:
        import unicodedata

        # Combining marks of the Basic Multilingual Plane as a translate
        # table, made once per task; rarer marks above it are checked one
        # character at a time.
        if not marks:
            marks.update({cp: None for cp in range(0x10000) if unicodedata.category(chr(cp)) == "Mn"})

        def one(text):
            if text.isascii():
                return text
            decomposed = unicodedata.normalize("NFD", text).translate(marks)
            if any(ord(ch) > 0xFFFF for ch in decomposed):
                decomposed = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
            return decomposed

        return s.map(one, na_action="ignore")

    return F.pandas_udf(strip_marks, T.StringType())


_STRIPPER = []


def strip_accents(c) -> Column:
    """Unicode NFD decomposition with every combining mark (category Mn) dropped."""
    if not _STRIPPER:
        _STRIPPER.append(_accent_stripper())
    return _STRIPPER[0](_col(c))


def fold(c) -> Column:
    """Comparison key ignoring case, spacing and accents: lower(norm(x)) without marks."""
    return strip_accents(F.lower(norm(c)))
