"""Reference SQL (DuckDB dialect) for the label, duplicate and report jobs.

Each constant states, over a view named ``wine``, what the job of the same
name returns. They are written independently of the Spark plans so tests can
compare the two.
"""

from __future__ import annotations

# The 29 whitespace characters of the whitespace rule, as an RE2 class.
WS = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def norm(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'))"


def blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '{WS}*'))"


def compose(w: str, n: str) -> str:
    """compose() over already normalised inputs ``w`` and ``n``."""
    return (
        f"CASE WHEN coalesce({w}, '') = '' AND coalesce({n}, '') = '' THEN NULL "
        f"WHEN coalesce({w}, '') = '' THEN {n} "
        f"WHEN coalesce({n}, '') = '' THEN {w} "
        f"WHEN strpos(lower({n}), lower({w})) > 0 THEN {n} "
        f"ELSE {w} || ' ' || {n} END"
    )


_BASE = f"""base AS (
  SELECT *, {norm('winery_name')} AS w, {norm('name')} AS n, {norm('ws_name')} AS p,
         {blank('ws_name')} AS p_blank
  FROM wine
)"""

_DUP_NAMES = """dup_names AS (
  SELECT ws_name, count(*) AS cnt FROM wine
  WHERE ws_name IS NOT NULL AND ws_name <> ''
  GROUP BY ws_name HAVING count(*) > 1
)"""

_GROUPS = """groups AS (
  SELECT winery_name, ws_name, ws_url, count(*) AS cnt FROM wine
  WHERE winery_name IS NOT NULL AND ws_name IS NOT NULL AND ws_url IS NOT NULL
  GROUP BY winery_name, ws_name, ws_url HAVING count(*) > 1
)"""

NORMALIZE_TEXT = f"""
SELECT id, {norm('winery_name')} AS winery_name, {norm('name')} AS name, {norm('ws_name')} AS ws_name
FROM wine
"""

FLAG_BLANK = f"""
SELECT id, {blank('winery_name')} AS winery_name_blank, {blank('name')} AS name_blank,
       {blank('ws_name')} AS ws_name_blank
FROM wine
"""

COMPOSE_LABEL = f"""
WITH {_BASE}
SELECT id, {compose('w', 'n')} AS label FROM base
"""

COMPOSE_LABEL_NULL_TEXT = f"""
WITH b AS (
  SELECT id, {norm("coalesce(winery_name, 'None')")} AS w, {norm("coalesce(name, 'None')")} AS n FROM wine
)
SELECT id, {compose('w', 'n')} AS label FROM b
"""

PREFERRED_LABEL = f"""
WITH {_BASE}
SELECT id, CASE WHEN NOT p_blank THEN p ELSE {compose('w', 'n')} END AS label FROM base
"""

_UNIQUE = f"""unique_rows AS (
  SELECT b.*,
    CASE WHEN b.p_blank THEN 'winery+name(ws_name_blank)'
         WHEN d.ws_name IS NOT NULL THEN 'winery+name(ws_name_dup)'
         ELSE 'ws_name' END AS source
  FROM base b LEFT JOIN dup_names d ON b.ws_name = d.ws_name
), labelled AS (
  SELECT *, CASE WHEN source = 'ws_name' THEN p ELSE {compose('w', 'n')} END AS label FROM unique_rows
)"""

UNIQUE_LABEL = f"""
WITH {_BASE}, {_DUP_NAMES}, {_UNIQUE}
SELECT id, source, label FROM labelled
"""

DUPLICATE_GROUPS = f"""
WITH {_GROUPS}
SELECT * FROM groups
"""

DUPLICATE_SIZE_BAND = f"""
WITH {_GROUPS}
SELECT * FROM groups WHERE cnt BETWEEN 3 AND 50
"""

DUPLICATE_SIZE_HISTOGRAM = f"""
WITH {_GROUPS}
SELECT cnt AS group_size, count(*) AS n_groups, sum(cnt) AS n_rows FROM groups GROUP BY cnt
"""

DUPLICATE_WS_NAMES = f"""
WITH {_DUP_NAMES}
SELECT * FROM dup_names
"""

DUPLICATE_WS_NAMES_NOCASE = """
SELECT lower(ws_name) AS name_key, count(*) AS cnt, count(DISTINCT ws_name) AS n_spellings
FROM wine WHERE ws_name IS NOT NULL AND ws_name <> ''
GROUP BY lower(ws_name) HAVING count(*) > 1
"""

DUPLICATE_GROUP_MEMBERS = f"""
WITH {_GROUPS}
SELECT w.id, w.winery_name, w.ws_name, w.ws_url, g.cnt AS group_size
FROM wine w JOIN groups g
  ON w.winery_name = g.winery_name AND w.ws_name = g.ws_name AND w.ws_url = g.ws_url
"""

FLAG_DUPLICATE_WS_NAMES = f"""
WITH {_DUP_NAMES}
SELECT w.id, d.ws_name IS NOT NULL AS ws_name_dup
FROM wine w LEFT JOIN dup_names d ON w.ws_name = d.ws_name
"""

DUPLICATE_RATE_BY_WINERY = f"""
WITH {_GROUPS}, {_DUP_NAMES}
SELECT w.winery_name, count(*) AS n_rows,
       count(*) FILTER (WHERE g.cnt IS NOT NULL) AS n_group_rows,
       count(*) FILTER (WHERE d.cnt IS NOT NULL) AS n_dup_name_rows,
       count(*) FILTER (WHERE w.deleted_at IS NOT NULL) AS n_deleted
FROM wine w
LEFT JOIN groups g ON w.winery_name = g.winery_name AND w.ws_name = g.ws_name AND w.ws_url = g.ws_url
LEFT JOIN dup_names d ON w.ws_name = d.ws_name
GROUP BY w.winery_name
"""

DUPLICATE_GROUP_REPORT = f"""
WITH {_BASE}, {_GROUPS}
SELECT g.winery_name, g.ws_name, g.ws_url, g.cnt,
       list(b.id ORDER BY b.id) AS ids,
       count(*) FILTER (WHERE b.deleted_at IS NOT NULL) AS n_deleted,
       coalesce(list(DISTINCT {compose('b.w', 'b.n')} ORDER BY {compose('b.w', 'b.n')})
                FILTER (WHERE {compose('b.w', 'b.n')} IS NOT NULL), []) AS labels
FROM base b JOIN groups g
  ON b.winery_name = g.winery_name AND b.ws_name = g.ws_name AND b.ws_url = g.ws_url
GROUP BY g.winery_name, g.ws_name, g.ws_url, g.cnt
"""

FILL_LABELS = f"""
WITH {_BASE}
SELECT id, CASE WHEN NOT p_blank THEN p ELSE {compose('w', 'n')} END AS after
FROM base WHERE id > 0 AND text_search IS NULL
"""

FILL_LABELS_ID_RANGE = f"""
WITH {_BASE}
SELECT id, CASE WHEN NOT p_blank THEN p ELSE {compose('w', 'n')} END AS after
FROM base WHERE id > 1000 AND id <= 50000 AND text_search IS NULL
"""

REBUILD_LABELS = f"""
WITH {_BASE}, {_DUP_NAMES}, {_UNIQUE}
SELECT id, source, text_search AS before, label AS after FROM labelled WHERE id > 0
"""

REBUILD_LABELS_ID_RANGE = f"""
WITH {_BASE}, {_DUP_NAMES}, {_UNIQUE}
SELECT id, source, text_search AS before, label AS after FROM labelled WHERE id > 1000 AND id <= 50000
"""

REBUILD_LABELS_PREVIEW = f"""
WITH {_BASE}, {_DUP_NAMES}, {_UNIQUE}
SELECT id, source, text_search AS before, label AS after FROM labelled WHERE id > 0
ORDER BY id LIMIT 10
"""

REBUILD_LABELS_NOCASE = f"""
WITH {_BASE}, dup_keys AS (
  SELECT lower(ws_name) AS k FROM wine WHERE ws_name IS NOT NULL AND ws_name <> ''
  GROUP BY lower(ws_name) HAVING count(*) > 1
), flagged AS (
  SELECT b.*, CASE WHEN b.p_blank THEN 'winery+name(ws_name_blank)'
                   WHEN d.k IS NOT NULL THEN 'winery+name(ws_name_dup)'
                   ELSE 'ws_name' END AS source
  FROM base b LEFT JOIN dup_keys d ON lower(b.ws_name) = d.k
)
SELECT id, source, text_search AS before,
       CASE WHEN source = 'ws_name' THEN p ELSE {compose('w', 'n')} END AS after
FROM flagged WHERE id > 0
"""

_REPAIR = f"""repair AS (
  SELECT b.id, 'winery+name(force)' AS source, b.text_search AS before, {compose('b.w', 'b.n')} AS after, g.cnt
  FROM base b JOIN groups g
    ON b.winery_name = g.winery_name AND b.ws_name = g.ws_name AND b.ws_url = g.ws_url
  WHERE b.id > 0
)"""

REPAIR_DUPLICATE_GROUPS = f"""
WITH {_BASE}, {_GROUPS}, {_REPAIR}
SELECT id, source, before, after FROM repair
"""

REPAIR_DUPLICATE_GROUPS_BAND = f"""
WITH {_BASE}, {_GROUPS}, {_REPAIR}
SELECT id, source, before, after FROM repair WHERE cnt BETWEEN 3 AND 50
"""

REPAIR_DUPLICATE_GROUPS_LIMITED = f"""
WITH {_BASE}, {_GROUPS}, {_REPAIR}
SELECT id, source, before, after FROM repair ORDER BY id LIMIT 100
"""

REPAIR_DUPLICATE_GROUPS_ID_RANGE = f"""
WITH {_BASE}, {_GROUPS}, {_REPAIR}
SELECT id, source, before, after FROM repair WHERE id > 1000 AND id <= 50000
"""

LABEL_COLLISIONS = f"""
WITH {_BASE}, {_DUP_NAMES}, {_UNIQUE}
SELECT label, count(*) AS n_ids, list(id ORDER BY id) AS ids
FROM labelled WHERE id > 0 AND label IS NOT NULL
GROUP BY label HAVING count(*) > 1
"""

LABEL_CHANGES_EFFECTIVE = f"""
WITH {_BASE}, {_DUP_NAMES}, {_UNIQUE}
SELECT id, source, text_search AS before, label AS after
FROM labelled WHERE id > 0 AND text_search IS DISTINCT FROM label
"""

UNFILLABLE_LABELS = f"""
SELECT id, winery_name, name, ws_name FROM wine
WHERE id > 0 AND text_search IS NULL AND {blank('ws_name')} AND {blank('winery_name')} AND {blank('name')}
"""

LABEL_SOURCE_COUNTS = f"""
WITH {_BASE}, {_DUP_NAMES}, {_UNIQUE}
SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE label IS NULL) AS n_null,
       count(*) FILTER (WHERE text_search IS DISTINCT FROM label) AS n_changed
FROM labelled WHERE id > 0 GROUP BY source
"""

RUN_SUMMARY_REBUILD = f"""
WITH {_BASE}, {_DUP_NAMES}, {_UNIQUE}
SELECT count(*) AS scanned, count(*) AS matched, count(*) AS updated, max(id) AS last_id,
       (SELECT count(*) FROM dup_names) AS dup_names,
       count(*) FILTER (WHERE source = 'ws_name') AS from_ws_name,
       count(*) FILTER (WHERE source = 'winery+name(ws_name_dup)') AS from_dup,
       count(*) FILTER (WHERE source = 'winery+name(ws_name_blank)') AS from_blank
FROM labelled WHERE id > 0
"""

RUN_SUMMARY_REPAIR_LIMITED = f"""
WITH {_BASE}, {_GROUPS}, {_REPAIR}, lim AS (
  SELECT * FROM repair ORDER BY id LIMIT 100
), stats AS (
  SELECT count(*) AS matched, max(id) AS mx FROM lim
), last AS (
  SELECT CASE WHEN (SELECT matched FROM stats) = 100 THEN (SELECT mx FROM stats)
              ELSE (SELECT max(id) FROM wine WHERE id > 0) END AS last_id
)
SELECT (SELECT count(*) FROM wine, last WHERE id > 0 AND id <= last.last_id) AS scanned,
       (SELECT matched FROM stats) AS matched, (SELECT matched FROM stats) AS updated,
       (SELECT last_id FROM last) AS last_id, (SELECT count(*) FROM groups) AS groups
"""

RUN_SUMMARY_FILL_LABELS = f"""
WITH {_BASE}, f AS (
  SELECT id, CASE WHEN NOT p_blank THEN p ELSE {compose('w', 'n')} END AS after
  FROM base WHERE id > 0 AND text_search IS NULL
)
SELECT count(*) AS selected, count(*) AS written, count(*) FILTER (WHERE after IS NULL) AS null_results,
       max(id) AS last_id FROM f
"""


def _profile(c: str) -> str:
    return f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE {c} = '') AS n_empty,
  count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '{WS}+')) AS n_space_only,
  count(*) FILTER (WHERE NOT {blank(c)} AND {norm(c)} <> {c}) AS n_padded,
  CAST(max(length({c})) AS INTEGER) AS max_chars
FROM wine"""


BLANK_PROFILE = "\nUNION ALL\n".join(
    _profile(c) for c in ["winery_name", "name", "ws_name", "ws_url", "text_search", "vv_parings", "ws_paring", "pairing"]
)
