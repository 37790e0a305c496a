"""Reference SQL (DuckDB dialect) for the tag jobs.

Written with a different method from the Spark plans: the list column is cut
into characters, a running sum of +1 for '(' and -1 for ')' gives the depth
(the sum minus the lowest value reached so far, floored at 0), and a comma
splits exactly where that depth is 0.
"""

from __future__ import annotations

from cuvee.plans.labels_sql import WS, blank, norm


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _key(x: str) -> str:
    return f"lower({norm(x)})"


_SPLIT = f"""chars AS (
  SELECT id, generate_subscripts(cs, 1) AS ord, unnest(cs) AS ch
  FROM (SELECT id, regexp_extract_all(vv_parings, '(?s).') AS cs FROM wine WHERE vv_parings IS NOT NULL)
), walk AS (
  SELECT id, ord, ch,
         sum(CASE WHEN ch = '(' THEN 1 WHEN ch = ')' THEN -1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ord) AS s
  FROM chars
), cuts AS (
  SELECT *, ch = ',' AND s = least(0, min(s) OVER (PARTITION BY id ORDER BY ord)) AS cut FROM walk
), numbered AS (
  SELECT *, sum(CASE WHEN cut THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ord) AS tok FROM cuts
), pieces AS (
  SELECT id, tok, {_strip("string_agg(ch, '' ORDER BY ord) FILTER (WHERE NOT cut)")} AS t
  FROM numbered GROUP BY id, tok
), split AS (
  SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY tok) AS INTEGER) AS pos, t AS tag
  FROM pieces WHERE t IS NOT NULL AND t <> ''
)"""

_VOCAB = f"""syn AS (
  SELECT {_key('source')} AS key, arg_min({norm('target')}, seq) AS target, min(seq) AS seq
  FROM pairing_synonyms GROUP BY {_key('source')}
), exc AS (
  SELECT DISTINCT {_key('tag')} AS key FROM pairing_exclusions
)"""

_CANON = f"""canon AS (
  SELECT s.id, s.pos, coalesce(y.target, {norm('s.tag')}) AS tag
  FROM split s LEFT JOIN syn y ON {_key('s.tag')} = y.key
)"""

_EXCL = f"""excl AS (
  SELECT * FROM canon WHERE {_key('tag')} NOT IN (SELECT key FROM exc)
)"""

_DEDUP = """dedup AS (
  SELECT id, pos, tag FROM (
    SELECT *, row_number() OVER (PARTITION BY id, lower(tag) ORDER BY pos) AS rn FROM excl WHERE tag <> ''
  ) WHERE rn = 1
)"""

_CANDS = f"""cands AS (
  SELECT id, pos, tag AS cand FROM split
  UNION ALL
  SELECT id, 1000000000 AS pos, ws_paring AS cand FROM wine WHERE NOT {blank('ws_paring')}
)"""

_MERGED = f"""mapped AS (
  SELECT c.id, c.pos, coalesce(y.target, {norm('c.cand')}) AS tag
  FROM cands c LEFT JOIN syn y ON {_key('c.cand')} = y.key
), kept AS (
  SELECT id, pos, tag FROM (
    SELECT *, row_number() OVER (PARTITION BY id, lower(tag) ORDER BY pos) AS rn FROM mapped
    WHERE tag <> '' AND {_key('tag')} NOT IN (SELECT key FROM exc)
  ) WHERE rn = 1
), lists AS (
  SELECT id, list(tag ORDER BY pos) AS tags FROM kept GROUP BY id
), merged AS (
  SELECT w.*, coalesce(l.tags, CAST([] AS VARCHAR[])) AS tags FROM wine w LEFT JOIN lists l ON w.id = l.id
)"""


def _json_escape(x: str) -> str:
    """JSON string body of ``x``: backslash, quote and control characters escaped."""
    short = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    out = f"replace(replace({x}, '\\', '\\\\'), '\"', '\\\"')"
    for code in range(1, 32):
        esc = short.get(code, f"\\u{code:04X}")
        out = f"replace({out}, chr({code}), '{esc}')"
    return out


def _encode(tags: str) -> str:
    return (
        f"CASE WHEN len({tags}) = 0 THEN NULL ELSE "
        f"'[' || array_to_string(list_transform({tags}, lambda x: '\"' || {_json_escape('x')} || '\"'), ', ') || ']' END"
    )


SPLIT_TAGS = f"""
WITH {_SPLIT}
SELECT id, pos, tag FROM split
"""

CANONICALIZE_TAGS = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANON}
SELECT id, pos, tag FROM canon
"""

EXCLUDE_TAGS = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANON}, {_EXCL}
SELECT id, pos, tag FROM excl
"""

DEDUPE_TAGS = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANON}, {_EXCL}, {_DEDUP}
SELECT id, pos, tag FROM dedup
"""

MERGE_TAGS = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, {_MERGED}
SELECT id, tags FROM merged
"""

ENCODE_TAGS = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, {_MERGED}
SELECT id, {_encode('tags')} AS pairing_json FROM merged
"""

FILL_TAGS = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, {_MERGED}
SELECT id, tags, {_encode('tags')} AS after FROM merged WHERE id > 0 AND pairing IS NULL
"""

FILL_TAGS_PREVIEW = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, {_MERGED}
SELECT id, vv_parings, ws_paring, tags, {_encode('tags')} AS after FROM merged WHERE id > 0 AND pairing IS NULL
ORDER BY id LIMIT 3
"""

UNFILLABLE_TAGS = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, {_MERGED}
SELECT id, vv_parings, ws_paring FROM merged WHERE id > 0 AND pairing IS NULL AND len(tags) = 0
"""

RUN_SUMMARY_FILL_TAGS = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, {_MERGED}, f AS (
  SELECT * FROM merged WHERE id > 0 AND pairing IS NULL
)
SELECT count(*) AS read, count(*) AS saved, count(*) FILTER (WHERE len(tags) = 0) AS null_results,
       CAST(0 AS BIGINT) AS failed, least(count(*), 3) AS printed, max(id) AS last_id FROM f
"""

TAG_FREQUENCY = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, {_MERGED}
SELECT tag, count(*) AS n_wines FROM kept GROUP BY tag
"""

TAG_COOCCURRENCE = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, {_MERGED}
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_wines
FROM kept a JOIN kept b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""

_UNMAPPED = f"""unmapped AS (
  SELECT {_key('cand')} AS tag_key, count(*) AS occurrences, count(DISTINCT id) AS n_wines
  FROM cands
  WHERE {_key('cand')} NOT IN (SELECT key FROM syn) AND {_key('cand')} NOT IN (SELECT key FROM exc)
  GROUP BY {_key('cand')}
)"""

UNMAPPED_TAGS = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, {_UNMAPPED}
SELECT * FROM unmapped
"""

TOP_UNMAPPED_TAGS = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, {_UNMAPPED}
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, tag_key) AS INTEGER) AS rank, tag_key, occurrences, n_wines
FROM unmapped ORDER BY occurrences DESC, tag_key LIMIT 20
"""

SYNONYM_CONFLICTS = f"""
WITH k AS (
  SELECT seq, source, target, {_key('source')} AS skey, {_key('target')} AS tkey FROM pairing_synonyms
)
SELECT a.seq, 'shadowed' AS problem, a.source, a.target, min(b.seq) AS other_seq
FROM k a JOIN k b ON a.skey = b.skey AND b.seq < a.seq GROUP BY a.seq, a.source, a.target
UNION ALL
SELECT a.seq, 'chain' AS problem, a.source, a.target, min(b.seq) AS other_seq
FROM k a JOIN k b ON a.tkey = b.skey GROUP BY a.seq, a.source, a.target
"""

SYNONYM_USAGE = f"""
WITH {_SPLIT}, {_VOCAB}, {_CANDS}, used AS (
  SELECT y.seq, count(*) AS uses FROM cands c JOIN syn y ON {_key('c.cand')} = y.key GROUP BY y.seq
)
SELECT p.seq, p.source, p.target, coalesce(u.uses, 0) AS uses
FROM pairing_synonyms p LEFT JOIN used u ON p.seq = u.seq
"""
