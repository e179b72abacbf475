"""DuckDB statements that state what the jobs return, used to test them.

Each constant is a complete query over the landed tables registered as views
under their own names (category_edges, place_edges, org_records, update_lines,
path_updates). They are plain, unoptimized definitions: recursion walks down
from the sentinels, windows order each key, and nothing is incremental.
"""

from __future__ import annotations

# Lineage of an edge log relation with (seq, child_id, parent_id): the CTEs
# log, cur, nodes, walk and lineage.
def _lineage_ctes(src: str) -> str:
    return f"""
log AS (
  SELECT seq, child_id, coalesce(parent_id, '__root__') AS parent_id FROM {src}
  WHERE child_id IS NOT NULL AND child_id NOT IN ('__root__', '__undefined__')),
cur AS (SELECT child_id, arg_max(parent_id, seq) AS parent_id, max(seq) AS seq FROM log GROUP BY child_id),
nodes AS (
  SELECT child_id AS node_id,
         CASE WHEN parent_id = child_id THEN '__undefined__' ELSE parent_id END AS parent_id,
         parent_id = child_id AS self_parent, false AS placeholder
  FROM cur
  UNION ALL
  SELECT DISTINCT parent_id, '__undefined__', false, true FROM log
  WHERE parent_id NOT IN ('__root__', '__undefined__') AND parent_id NOT IN (SELECT child_id FROM cur)),
walk AS (
  SELECT node_id, CASE WHEN parent_id = '__root__' THEN []::VARCHAR[] ELSE ['__undefined__'] END AS parents
  FROM nodes WHERE parent_id IN ('__root__', '__undefined__')
  UNION ALL
  SELECT n.node_id, list_append(w.parents, w.node_id) FROM walk w JOIN nodes n ON n.parent_id = w.node_id),
lineage AS (
  SELECT n.node_id, w.parents,
         CASE WHEN w.node_id IS NULL THEN 'cyclic'
              WHEN list_contains(w.parents, '__undefined__') THEN 'undefined' ELSE 'rooted' END AS status
  FROM nodes n LEFT JOIN walk w ON w.node_id = n.node_id)"""


def _lineage(src: str, tail: str = "SELECT node_id, parents, status FROM lineage") -> str:
    return f"WITH RECURSIVE {_lineage_ctes(src)}\n{tail}"


_CUT = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

# Category edges with copies removed.
_CATEGORY = "(SELECT DISTINCT seq, child_id, parent_id, produced_at, landed_at FROM category_edges)"

# Decoded message records, copies removed.
_ORG = """(SELECT DISTINCT kafka_offset AS seq, kafka_partition, decode(record_key) AS child_id,
                  decode(record_value) AS parent_id FROM org_records)"""

# Parent transitions of an edge relation (seq, child_id, parent_id), copies removed.
def _transitions(src: str) -> str:
    return f"""(SELECT seq, child_id,
       coalesce(lag(parent_id) OVER (PARTITION BY child_id ORDER BY seq), '__undefined__') AS old_parent_id,
       parent_id AS new_parent_id
  FROM (SELECT DISTINCT seq, child_id, coalesce(parent_id, '__root__') AS parent_id FROM {src}
        WHERE child_id IS NOT NULL AND child_id NOT IN ('__root__', '__undefined__')
          AND coalesce(parent_id, '__root__') <> child_id))"""


def _changes(src: str) -> str:
    return f"(SELECT * FROM {_transitions(src)} WHERE old_parent_id <> new_parent_id)"


def _child_sets(changes: str) -> str:
    return f"""WITH moves AS (
  SELECT seq, old_parent_id AS parent_id, child_id, false AS is_add FROM {changes}
  UNION ALL SELECT seq, new_parent_id, child_id, true FROM {changes}),
pairs AS (SELECT parent_id, child_id, arg_max(is_add, seq) AS is_add FROM moves GROUP BY parent_id, child_id)
SELECT parent_id, list_sort(coalesce(list(child_id) FILTER (WHERE is_add), []::VARCHAR[])) AS children
FROM pairs GROUP BY parent_id"""


# Edges parsed from typed lines.
_EDGES = """(SELECT line_no * 1000000 + k AS seq, line_no, CAST(k AS INTEGER) AS pair_no,
        tokens[2 * k + 1] AS child_id, tokens[2 * k + 2] AS parent_id
 FROM (SELECT line_no, tokens, unnest(range(len(tokens) // 2)) AS k
       FROM (SELECT line_no, list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+'), lambda t: t <> '') AS tokens
             FROM update_lines)
       WHERE len(tokens) > 0 AND len(tokens) % 2 = 0))"""

_LATEST_PATHS = """(SELECT node_id, last.parents AS parents, last.seq AS seq FROM (
   SELECT node_id, arg_max({'seq': seq, 'parents': parents}, seq) AS last FROM path_updates GROUP BY node_id)
 WHERE last.parents IS NOT NULL)"""

RESOLVE_LINEAGE_SQL = _lineage("category_edges")

LINEAGE_AS_OF_SQL = _lineage(f"(SELECT * FROM category_edges WHERE landed_at < {_CUT})")

PLACE_LINEAGE_SQL = _lineage("place_edges")

ORG_CHART_LINEAGE_SQL = _lineage(_ORG)

CONSOLE_TO_LINEAGE_SQL = _lineage(_EDGES)

EDGE_PAIRS_INGEST_SQL = f"SELECT * FROM {_EDGES}"

EDGE_LOG_SCAN_SQL = f"SELECT seq, kafka_partition, child_id, parent_id FROM {_ORG}"

SPLIT_SELF_PARENTS_SQL = f"""SELECT seq, child_id, parent_id,
  CASE WHEN child_id IS NOT DISTINCT FROM parent_id THEN 'self' ELSE 'rest' END AS branch FROM {_CATEGORY}"""

NORMALIZE_PARENTS_SQL = f"SELECT seq, child_id, coalesce(parent_id, '__root__') AS parent_id FROM {_CATEGORY}"

CURRENT_EDGES_SQL = """SELECT child_id, arg_max(coalesce(parent_id, '__root__'), seq) AS parent_id, max(seq) AS seq
FROM category_edges WHERE child_id IS NOT NULL AND child_id NOT IN ('__root__', '__undefined__') GROUP BY child_id"""

MISSING_PARENTS_SQL = _lineage(
    "category_edges", "SELECT node_id, ['__undefined__'] AS parents FROM nodes WHERE placeholder"
)

SELF_PARENT_LINEAGE_SQL = """SELECT DISTINCT child_id AS node_id, ['__undefined__'] AS parents FROM category_edges
WHERE child_id = parent_id AND child_id NOT IN ('__root__', '__undefined__')"""

PARENT_TRANSITIONS_SQL = f"SELECT * FROM {_transitions('category_edges')}"

DROP_REDUNDANT_TRANSITIONS_SQL = f"SELECT * FROM {_changes('category_edges')}"

CHILD_TRANSITIONS_SQL = f"""SELECT seq, old_parent_id AS parent_id, child_id, false AS is_add FROM {_changes('category_edges')}
UNION ALL SELECT seq, new_parent_id, child_id, true FROM {_changes('category_edges')}"""

CHILDREN_INDEX_SQL = _child_sets(_changes("category_edges"))

ROOT_LINEAGE_SQL = f"""SELECT DISTINCT child_id AS node_id, []::VARCHAR[] AS parents FROM {_changes('category_edges')}
WHERE new_parent_id = '__root__'"""

LINEAGE_UNION_SQL = RESOLVE_LINEAGE_SQL

ANCESTOR_CLOSURE_SQL = _lineage(
    "category_edges",
    """SELECT node_id, parents[i] AS ancestor_id, CAST(len(parents) - i + 1 AS INTEGER) AS distance
FROM (SELECT node_id, parents, unnest(range(1, len(parents) + 1)) AS i FROM lineage WHERE parents IS NOT NULL)
WHERE parents[i] <> '__undefined__'""",
)

DESCENDANT_COUNTS_SQL = _lineage(
    "category_edges",
    """SELECT l.node_id, CAST(count(d.node_id) AS BIGINT) AS descendants
FROM lineage l LEFT JOIN (SELECT node_id, unnest(parents) AS anc FROM lineage WHERE parents IS NOT NULL) d
  ON d.anc = l.node_id
GROUP BY l.node_id""",
)

PLACEHOLDER_IMPACT_SQL = _lineage(
    "category_edges",
    """SELECT p.node_id,
  CAST((SELECT count(*) FROM nodes c WHERE c.parent_id = p.node_id) AS BIGINT) AS direct_children,
  CAST((SELECT count(*) FROM lineage d WHERE list_contains(d.parents, p.node_id)) AS BIGINT) AS descendants
FROM nodes p WHERE p.placeholder""",
)

CYCLE_MEMBERS_SQL = _lineage(
    "category_edges",
    """, up AS (
  SELECT n.node_id AS origin, n.parent_id AS hop, 1 AS steps FROM nodes n JOIN lineage l USING (node_id)
  WHERE l.status = 'cyclic'
  UNION ALL
  SELECT u.origin, n.parent_id, u.steps + 1 FROM up u JOIN nodes n ON n.node_id = u.hop
  WHERE u.hop <> u.origin AND u.steps < (SELECT count(*) FROM lineage WHERE status = 'cyclic')),
members AS (SELECT DISTINCT origin AS node_id FROM up WHERE hop = origin),
cyc AS (SELECT m.node_id, min(u.hop) AS cycle_id, count(DISTINCT u.hop) AS cycle_size
        FROM members m JOIN up u ON u.origin = m.node_id GROUP BY m.node_id)
SELECT node_id, cycle_id, CAST(cycle_size AS INTEGER) AS cycle_size FROM cyc""",
)

LINEAGE_SUMMARY_SQL = _lineage(
    "category_edges",
    f"""SELECT
  (SELECT CAST(count(DISTINCT seq) AS BIGINT) FROM category_edges) AS log_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM {_changes('category_edges')}) AS transitions,
  CAST(count(*) AS BIGINT) AS nodes,
  CAST(count(*) FILTER (WHERE status = 'rooted') AS BIGINT) AS rooted,
  CAST(count(*) FILTER (WHERE status = 'undefined') AS BIGINT) AS undefined,
  CAST(count(*) FILTER (WHERE status = 'cyclic') AS BIGINT) AS cyclic,
  CAST(coalesce(max(len(parents)) FILTER (WHERE status <> 'cyclic'), 0) AS INTEGER) AS longest_path
FROM lineage""",
)

REJECTED_UPDATES_SQL = _lineage(
    "category_edges",
    """SELECT DISTINCT child_id AS node_id, 'self_parent' AS reason FROM category_edges
  WHERE child_id = parent_id AND child_id NOT IN ('__root__', '__undefined__')
UNION SELECT node_id, 'cycle' FROM lineage WHERE status = 'cyclic'
UNION SELECT DISTINCT child_id, 'invalid_child' FROM category_edges
  WHERE child_id IS NULL OR child_id IN ('__root__', '__undefined__')""",
)

COMPACT_CHANGELOG_SQL = """SELECT last.seq AS seq, child_id, last.parent_id AS parent_id, last.produced_at AS produced_at,
  last.landed_at AS landed_at FROM (
  SELECT child_id, arg_max({'seq': seq, 'parent_id': parent_id, 'produced_at': produced_at, 'landed_at': landed_at}, seq) AS last
  FROM category_edges WHERE child_id IS NOT NULL GROUP BY child_id)"""

EXPIRE_CHILD_TRANSITIONS_SQL = f"""WITH t AS (
  SELECT c.*, e.landed_at FROM {_changes('category_edges')} c
  JOIN (SELECT DISTINCT seq, landed_at FROM category_edges) e USING (seq)),
moves AS (SELECT seq, old_parent_id AS parent_id, child_id, false AS is_add, landed_at FROM t
          UNION ALL SELECT seq, new_parent_id, child_id, true, landed_at FROM t)
SELECT * FROM moves WHERE landed_at >= (SELECT max(landed_at) FROM category_edges) - INTERVAL 168 HOUR"""

LINEAGE_LATEST_SQL = f"SELECT * FROM {_LATEST_PATHS}"

LINEAGE_HISTORY_SQL = "SELECT DISTINCT seq, node_id, parents FROM path_updates ORDER BY seq"

LINEAGE_REPORT_LINES_SQL = f"""SELECT node_id, 'ID ' || node_id || ' has parents List(' || array_to_string(parents, ', ') || ')' AS line
FROM {_LATEST_PATHS}"""

LINEAGE_TAIL_SQL = f"""SELECT DISTINCT seq, node_id, parents, landed_at FROM path_updates
WHERE seq > (SELECT coalesce(max(seq), -1) FROM path_updates WHERE landed_at < {_CUT})"""

CHILDREN_WITH_LINEAGE_SQL = f"""WITH sets AS ({_child_sets(_changes('category_edges'))})
SELECT s.parent_id, p.parents AS parent_lineage, s.children FROM sets s JOIN {_LATEST_PATHS} p ON p.node_id = s.parent_id"""

CYCLE_GUARD_SQL = f"""WITH sets AS ({_child_sets(_changes('category_edges'))})
SELECT s.parent_id, NOT list_contains(p.parents, s.parent_id) AS accepted,
  CASE WHEN NOT list_contains(p.parents, s.parent_id) THEN list_append(p.parents, s.parent_id) END AS new_lineage
FROM sets s JOIN {_LATEST_PATHS} p ON p.node_id = s.parent_id"""

_PROPOSALS = f"""WITH sets AS ({_child_sets(_changes('category_edges'))}),
guarded AS (SELECT s.parent_id, s.children, list_append(p.parents, s.parent_id) AS new_lineage
  FROM sets s JOIN {_LATEST_PATHS} p ON p.node_id = s.parent_id WHERE NOT list_contains(p.parents, s.parent_id)),
proposals AS (SELECT unnest(children) AS child_id, parent_id, new_lineage AS parents FROM guarded)"""

PROPAGATE_LINEAGE_SQL = f"{_PROPOSALS}\nSELECT child_id, parent_id, parents FROM proposals"

CHANGED_LINEAGE_SQL = f"""{_PROPOSALS}
SELECT q.child_id AS node_id, q.parents FROM proposals q LEFT JOIN {_LATEST_PATHS} s ON s.node_id = q.child_id
WHERE s.parents IS DISTINCT FROM q.parents"""

ORG_MANAGER_CHANGES_SQL = f"SELECT * FROM {_changes(_ORG)}"

ORG_DIRECT_REPORTS_SQL = _child_sets(_changes(_ORG))

ORG_REJECTED_UPDATES_SQL = _lineage(
    _ORG,
    f"""SELECT DISTINCT child_id AS node_id, 'self_parent' AS reason FROM {_ORG} o
  WHERE child_id = parent_id AND child_id NOT IN ('__root__', '__undefined__')
UNION SELECT node_id, 'cycle' FROM lineage WHERE status = 'cyclic'
UNION SELECT DISTINCT child_id, 'invalid_child' FROM {_ORG} o
  WHERE child_id IS NULL OR child_id IN ('__root__', '__undefined__')""",
)

UPDATE_LINEAGE_SQL = f"""WITH after AS ({_lineage('category_edges')}),
before AS ({_lineage(f"(SELECT * FROM category_edges WHERE landed_at < {_CUT})")})
SELECT a.node_id, a.parents, a.status FROM after a LEFT JOIN before b ON b.node_id = a.node_id
WHERE b.node_id IS NULL OR a.parents IS DISTINCT FROM b.parents OR a.status IS DISTINCT FROM b.status"""

STAGE_TABLES_ROUNDTRIP_SQL = CHILDREN_INDEX_SQL

# Lineage per landing month m: the edges landed up to the end of m, for every m
# that has rows. Same definitions as _lineage_ctes, keyed by m.
_MONTHLY_LINEAGE = """WITH RECURSIVE
months AS (SELECT DISTINCT CAST(year(landed_at) * 100 + month(landed_at) AS BIGINT) AS m FROM category_edges),
ranked AS (SELECT m, lag(m) OVER (ORDER BY m) AS prev_m FROM months),
log AS (
  SELECT DISTINCT mo.m, e.seq, e.child_id, coalesce(e.parent_id, '__root__') AS parent_id
  FROM category_edges e JOIN months mo
    ON CAST(year(e.landed_at) * 100 + month(e.landed_at) AS BIGINT) <= mo.m
  WHERE e.child_id IS NOT NULL AND e.child_id NOT IN ('__root__', '__undefined__')),
cur AS (SELECT m, child_id, arg_max(parent_id, seq) AS parent_id FROM log GROUP BY m, child_id),
nodes AS (
  SELECT m, child_id AS node_id,
         CASE WHEN parent_id = child_id THEN '__undefined__' ELSE parent_id END AS parent_id FROM cur
  UNION ALL
  SELECT DISTINCT l.m, l.parent_id, '__undefined__' FROM log l
  WHERE l.parent_id NOT IN ('__root__', '__undefined__')
    AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.m = l.m AND c.child_id = l.parent_id)),
walk AS (
  SELECT m, node_id, CASE WHEN parent_id = '__root__' THEN []::VARCHAR[] ELSE ['__undefined__'] END AS parents
  FROM nodes WHERE parent_id IN ('__root__', '__undefined__')
  UNION ALL
  SELECT n.m, n.node_id, list_append(w.parents, w.node_id)
  FROM walk w JOIN nodes n ON n.m = w.m AND n.parent_id = w.node_id),
lineage AS (
  SELECT n.m, n.node_id, w.parents,
         CASE WHEN w.node_id IS NULL THEN 'cyclic'
              WHEN list_contains(w.parents, '__undefined__') THEN 'undefined' ELSE 'rooted' END AS status
  FROM nodes n LEFT JOIN walk w ON w.m = n.m AND w.node_id = n.node_id)"""

LINEAGE_CHANGELOG_SQL = f"""{_MONTHLY_LINEAGE}
SELECT a.m AS batch_id, a.node_id, a.parents, a.status
FROM lineage a JOIN ranked r ON r.m = a.m
LEFT JOIN lineage b ON b.m = r.prev_m AND b.node_id = a.node_id
WHERE b.node_id IS NULL OR a.parents IS DISTINCT FROM b.parents OR a.status IS DISTINCT FROM b.status"""

PLACEHOLDER_LOOKALIKES_SQL = _lineage(
    "category_edges",
    """, keyed AS (
  SELECT node_id, placeholder,
         lower(regexp_replace(nfc_normalize(node_id), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS k
  FROM nodes)
SELECT p.node_id AS placeholder_id, d.node_id,
       CAST((SELECT count(*) FROM nodes c WHERE c.parent_id = p.node_id) AS BIGINT) AS direct_children
FROM keyed p JOIN keyed d ON d.k = p.k AND NOT d.placeholder
WHERE p.placeholder""",
)

LINEAGE_DIFF_SQL = f"""SELECT n.node_id, o.parents AS old_parents, o.status AS old_status,
  n.parents AS new_parents, n.status AS new_status
FROM ({_lineage("(SELECT * FROM category_edges WHERE landed_at < TIMESTAMPTZ '2026-05-01 00:00:00+00')")}) n
LEFT JOIN ({_lineage("(SELECT * FROM category_edges WHERE landed_at < TIMESTAMPTZ '2026-03-01 00:00:00+00')")}) o
  ON o.node_id = n.node_id
WHERE n.parents IS DISTINCT FROM o.parents OR n.status IS DISTINCT FROM o.status"""

STORED_PATH_REPAIRS_SQL = f"""SELECT coalesce(s.node_id, l.node_id) AS node_id,
  CASE WHEN s.parents IS NULL THEN 'missing' WHEN l.parents IS NULL THEN 'surplus' ELSE 'wrong' END AS problem,
  s.parents AS stored_parents, l.parents AS actual_parents
FROM (SELECT node_id, parents FROM path_updates
      QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY seq DESC) = 1) s
FULL JOIN ({RESOLVE_LINEAGE_SQL}) l ON l.node_id = s.node_id
WHERE s.parents IS DISTINCT FROM l.parents"""

LINEAGE_CHANGE_FEED_SQL = f"SELECT * FROM ({LINEAGE_CHANGELOG_SQL}) WHERE batch_id > 202603"
