"""Reference SQL (DuckDB dialect) for the change-feed and snapshot jobs.

Views ``wine``, ``wine_updates``, ``pairing_synonyms`` and
``pairing_exclusions`` hold the inputs. Winners are ranked with a window
here, where the Spark plan uses one aggregation.
"""

from __future__ import annotations

from cuvee.plans import labels_sql as ls
from cuvee.plans import tags_sql as ts

_COLS = "id, winery_name, name, ws_name, ws_url, deleted_at, text_search, vv_parings, ws_paring, pairing"

_REASON = """CASE WHEN id IS NULL THEN 'null_id'
     WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
     WHEN changed_at IS NULL THEN 'null_changed_at' END"""

VALIDATE_WINE_UPDATES = f"""
SELECT DISTINCT change_id, reason, id, op, changed_at
FROM (SELECT *, {_REASON} AS reason FROM wine_updates) WHERE reason IS NOT NULL
"""

DEDUPE_WINE_UPDATES = """
SELECT DISTINCT * FROM wine_updates
"""

_LATEST = f"""v AS (
  SELECT DISTINCT * FROM wine_updates WHERE ({_REASON}) IS NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn FROM v
), counts AS (
  SELECT id, count(DISTINCT change_id) AS n_changes FROM v GROUP BY id
), latest AS (
  SELECT r.*, c.n_changes FROM ranked r JOIN counts c ON r.id = c.id WHERE r.rn = 1
)"""

LATEST_WINE_UPDATES = f"""
WITH {_LATEST}
SELECT id, change_id, op, changed_at, n_changes FROM latest
"""

UPDATE_TIE_REPORT = f"""
WITH {_LATEST}, top AS (
  SELECT id, max(changed_at) AS mx FROM v GROUP BY id
)
SELECT v.id, t.mx AS changed_at, count(DISTINCT v.change_id) AS n_tied, max(v.change_id) AS winner_change_id
FROM v JOIN top t ON v.id = t.id AND v.changed_at = t.mx
GROUP BY v.id, t.mx HAVING count(DISTINCT v.change_id) >= 2
"""

_MERGED_WINE = """merged_wine AS (
  SELECT coalesce(w.id, l.id) AS id,
    CASE WHEN l.op = 'upsert' THEN l.winery_name ELSE w.winery_name END AS winery_name,
    CASE WHEN l.op = 'upsert' THEN l.name ELSE w.name END AS name,
    CASE WHEN l.op = 'upsert' THEN l.ws_name ELSE w.ws_name END AS ws_name,
    CASE WHEN l.op = 'upsert' THEN l.ws_url ELSE w.ws_url END AS ws_url,
    CASE WHEN l.op = 'delete' THEN l.changed_at
         WHEN l.op = 'upsert' AND w.id IS NULL THEN NULL
         ELSE w.deleted_at END AS deleted_at,
    CASE WHEN l.op = 'upsert' THEN NULL ELSE w.text_search END AS text_search,
    CASE WHEN l.op = 'upsert' THEN l.vv_parings ELSE w.vv_parings END AS vv_parings,
    CASE WHEN l.op = 'upsert' THEN l.ws_paring ELSE w.ws_paring END AS ws_paring,
    CASE WHEN l.op = 'upsert' THEN NULL ELSE w.pairing END AS pairing
  FROM wine w FULL OUTER JOIN latest l ON w.id = l.id
  WHERE w.id IS NOT NULL OR l.op = 'upsert'
)"""

MERGE_WINE_UPDATES = f"""
WITH {_LATEST}, {_MERGED_WINE}
SELECT {_COLS} FROM merged_wine
"""

APPLY_LABEL_CHANGES = f"""
WITH {ls._BASE}, {ls._GROUPS}, {ls._REPAIR}
SELECT w.id, w.winery_name, w.name, w.ws_name, w.ws_url, w.deleted_at,
       CASE WHEN r.id IS NOT NULL THEN r.after ELSE w.text_search END AS text_search,
       w.vv_parings, w.ws_paring, w.pairing
FROM wine w LEFT JOIN repair r ON w.id = r.id
"""

_TAG_CTES = f"{ts._SPLIT}, {ts._VOCAB}, {ts._CANDS}, {ts._MERGED}"

APPLY_TAG_CHANGES = f"""
WITH {_TAG_CTES}
SELECT id, winery_name, name, ws_name, ws_url, deleted_at, text_search, vv_parings, ws_paring,
       CASE WHEN id > 0 AND pairing IS NULL THEN {ts._encode('tags')} ELSE pairing END AS pairing
FROM merged
"""

_ENRICH_BODY = f"""{ls._BASE}, {_TAG_CTES}, labels AS (
  SELECT id, CASE WHEN NOT p_blank THEN p ELSE {ls.compose('w', 'n')} END AS label FROM base
)
SELECT m.id, m.winery_name, m.name, m.ws_name, m.ws_url, m.deleted_at,
       CASE WHEN m.id > 0 AND m.text_search IS NULL THEN l.label ELSE m.text_search END AS text_search,
       m.vv_parings, m.ws_paring,
       CASE WHEN m.id > 0 AND m.pairing IS NULL THEN {ts._encode('m.tags')} ELSE m.pairing END AS pairing
FROM merged m JOIN labels l ON m.id = l.id
"""

ENRICH_CATALOGUE = f"""
WITH {_ENRICH_BODY}
"""

REFRESH_AFTER_UPDATES = f"""
WITH {_LATEST}, {_MERGED_WINE}, wine AS (SELECT {_COLS} FROM merged_wine), {_ENRICH_BODY}
"""
