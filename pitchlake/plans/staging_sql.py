"""Reference SQL (DuckDB dialect) for staging, identity and canonical builds.

The statements are composed from shared common table expressions; each one
reads the raw tables as views named after them and is used to test the
matching Spark job."""


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _blank(c: str) -> str:
    return f"({c}.text IS NULL OR {_trim(c + '.text')} = '' OR (coalesce({c}.is_number, false) AND TRY_CAST({c}.text AS DOUBLE) = 0))"


def _text(c: str) -> str:
    return f"nullif({_trim(c + '.text')}, '')"


def _int_or_null(c: str, t: str = "BIGINT") -> str:
    return (
        f"(CASE WHEN coalesce({c}.is_number, false) AND {c}.text IS NOT NULL "
        f"THEN nullif(TRY_CAST(trunc(TRY_CAST({c}.text AS DOUBLE)) AS {t}), 0) "
        f"WHEN regexp_full_match({_trim(c + '.text')}, '[+-]?[0-9]+') THEN TRY_CAST({_trim(c + '.text')} AS {t}) END)"
    )


def _int_or_default(c: str, t: str = "INTEGER") -> str:
    return (
        f"coalesce(CASE WHEN coalesce({c}.is_number, false) AND {c}.text IS NOT NULL "
        f"THEN TRY_CAST(trunc(TRY_CAST({c}.text AS DOUBLE)) AS {t}) "
        f"WHEN regexp_full_match({_trim(c + '.text')}, '[+-]?[0-9]+') THEN TRY_CAST({_trim(c + '.text')} AS {t}) END, 0)"
    )


def _double_or_default(c: str) -> str:
    return (
        f"coalesce(CASE WHEN coalesce({c}.is_number, false) AND {c}.text IS NOT NULL THEN TRY_CAST({c}.text AS DOUBLE) "
        f"WHEN regexp_full_match({_trim(c + '.text')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({_trim(c + '.text')} AS DOUBLE) END, 6.0)"
    )


def name_key_sql(x: str) -> str:
    """Accent-, case- and token-order-free match key."""
    return f"array_to_string(list_sort(list_filter(regexp_split_to_array(lower(strip_accents({x})), '\\s+'), lambda t: t <> '')), ' ')"


def uid_sql(x: str) -> str:
    return f"left(sha1({name_key_sql(x)}), 16)"


_DATA_ROW = f"row_no >= 3 AND cells IS NOT NULL AND list_bool_or(list_transform(cells, lambda c: NOT {_blank('c')}))"

# Price-list rows: qualifying drops, the latest per competition, typed and validated.
ANCHOR_CTE = f"""
q AS (
  SELECT *, split_part(path, '/', 2) AS competition, split_part(path, '/', 3) AS snapshot,
         string_split(path, '/')[-1] AS file
  FROM quote_rows),
qualifying AS (SELECT * FROM q WHERE file = 'quotazioni.xlsx' AND regexp_full_match(snapshot, '[0-9]+')),
latest AS (SELECT competition, max(snapshot) AS snapshot FROM qualifying GROUP BY competition),
typed_all AS (
  SELECT path, row_no, competition, snapshot,
         {_int_or_null('cells[1]')} AS source_id, upper({_text('cells[2]')}) AS role,
         {_text('cells[4]')} AS name, {_text('cells[5]')} AS team,
         {_int_or_null('cells[6]', 'INTEGER')} AS price_current, {_int_or_null('cells[7]', 'INTEGER')} AS price_initial,
         {_int_or_null('cells[12]', 'INTEGER')} AS market_value
  FROM qualifying WHERE {_DATA_ROW} AND len(cells) >= 12),
kept_all AS (
  SELECT *,
         list_filter([CASE WHEN role IS NULL OR role NOT IN ('P', 'D', 'C', 'A') THEN 'role' END,
                      CASE WHEN price_current < 1 THEN 'price_current' END,
                      CASE WHEN price_initial < 1 THEN 'price_initial' END], lambda e: e IS NOT NULL) AS errors,
         {uid_sql('name')} AS player_uid
  FROM typed_all
  WHERE name IS NOT NULL AND team IS NOT NULL AND price_current IS NOT NULL AND price_initial IS NOT NULL
    AND role IN ('P', 'D', 'C', 'A')),
anchor AS (SELECT kept_all.*, len(errors) = 0 AS valid FROM kept_all JOIN latest USING (competition, snapshot)),
crosswalk AS (
  SELECT source_id, arg_max_null(player_uid, (path, row_no)) AS player_uid
  FROM anchor WHERE source_id IS NOT NULL AND source_id <> 0 GROUP BY source_id)"""

_HEADERS = {
    "id": "id", "nome": "name", "squadra": "team", "pv": "rated_apps", "mv": "mean_rating", "fm": "source_score",
    "gf": "goals", "gs": "goals_conceded", "rp": "pens_saved", "r+": "pens_scored", "r-": "pens_missed",
    "ass": "assists", "amm": "yellow_cards", "esp": "red_cards", "au": "own_goals",
}
_HEADER_MAP = "MAP {" + ", ".join(f"'{k}': '{v}'" for k, v in _HEADERS.items()) + "}"
_INTS = ("rated_apps", "goals", "goals_conceded", "pens_saved", "pens_scored", "pens_missed", "assists", "yellow_cards", "red_cards", "own_goals")


def _cell(field: str) -> str:
    return f"(CASE WHEN p.{field} IS NOT NULL THEN s.cells[p.{field} + 1] END)"


# Season-statistics rows: season folders, header positions, typed and validated.
HISTORY_CTE = f"""
st AS (
  SELECT *, split_part(path, '/', 2) AS competition, split_part(path, '/', 3) AS label,
         string_split(path, '/')[-1] AS file
  FROM stat_rows),
broken AS (SELECT DISTINCT path FROM st WHERE error IS NOT NULL),
seasons AS (
  SELECT path, competition, label AS season, row_no, cells FROM st
  WHERE file = 'stats.xlsx' AND length(label) - length(replace(label, '-', '')) = 1 AND row_no IS NOT NULL
    AND path NOT IN (SELECT path FROM broken)),
headers AS (
  SELECT path, field, max(pos)::INTEGER AS position FROM (
    SELECT path, {_HEADER_MAP}[lower({_trim('h.text')})] AS field, pos - 1 AS pos
    FROM (SELECT path, unnest(cells) AS h, generate_subscripts(cells, 1) AS pos FROM st
          WHERE file = 'stats.xlsx' AND row_no = 2 AND cells IS NOT NULL AND path NOT IN (SELECT path FROM broken)))
  WHERE field IS NOT NULL GROUP BY path, field),
wide AS (
  SELECT path, {", ".join(f"max(position) FILTER (WHERE field = '{f}') AS {f}" for f in sorted(set(_HEADERS.values())))}
  FROM headers GROUP BY path),
typed_h AS (
  SELECT s.path, s.row_no, s.season, s.competition,
         {_int_or_default(_cell('id'), 'BIGINT')} AS source_id, {_text(_cell('name'))} AS name, {_text(_cell('team'))} AS team,
         {_double_or_default(_cell('mean_rating'))} AS mean_rating, {_double_or_default(_cell('source_score'))} AS source_score,
         {", ".join(f"{_int_or_default(_cell(f))} AS {f}" for f in _INTS)}
  FROM seasons s LEFT JOIN wide p USING (path)
  WHERE s.row_no >= 3 AND s.cells IS NOT NULL AND list_bool_or(list_transform(s.cells, lambda c: NOT {_blank('c')}))),
history AS (
  SELECT *, len(errors) = 0 AS valid FROM (
    SELECT *, list_filter([{", ".join(f"CASE WHEN {c} < 0 THEN '{c}' END" for c in ("rated_apps", "goals", "goals_conceded", "pens_saved", "pens_scored", "assists", "yellow_cards", "red_cards"))},
                           CASE WHEN NOT (mean_rating BETWEEN 0 AND 10) THEN 'mean_rating' END], lambda e: e IS NOT NULL) AS errors
    FROM typed_h WHERE name IS NOT NULL AND team IS NOT NULL)),
resolved AS (
  SELECT h.*, coalesce(x.player_uid, {uid_sql('h.name')}) AS player_uid, x.player_uid IS NULL AS is_new
  FROM history h LEFT JOIN crosswalk x USING (source_id) WHERE h.valid),
facts AS (
  SELECT path, row_no, player_uid, season, rated_apps, rated_apps AS scored_apps, mean_rating, source_score,
         NULL::DOUBLE AS league_score, goals, assists, NULL::INTEGER AS assists_soft, NULL::INTEGER AS assists_classic,
         NULL::INTEGER AS assists_gold, yellow_cards, red_cards, own_goals, pens_scored, pens_missed, pens_saved,
         goals_conceded, NULL::INTEGER AS clean_sheets
  FROM resolved)"""

_FACT_LAST = ("rated_apps", "scored_apps", "mean_rating", "source_score", "goals", "assists", "yellow_cards", "red_cards", "pens_scored", "pens_saved", "goals_conceded")
_FACT_FIRST = ("league_score", "assists_soft", "assists_classic", "assists_gold", "own_goals", "pens_missed", "clean_sheets")
FACT_COLUMNS = ("player_uid", "season", "rated_apps", "scored_apps", "mean_rating", "source_score", "league_score", "goals", "assists",
                "assists_soft", "assists_classic", "assists_gold", "yellow_cards", "red_cards", "own_goals", "pens_scored",
                "pens_missed", "pens_saved", "goals_conceded", "clean_sheets")

# Season facts loaded into an empty table in (season, path, row_no) order.
FACT_CTE = f"""
ordered AS (SELECT *, row_number() OVER (ORDER BY season, path, row_no) AS ord FROM facts),
fact AS (
  SELECT player_uid, season,
         {", ".join(f"arg_max_null({c}, ord) AS {c}" if c in _FACT_LAST else f"arg_min_null({c}, ord) AS {c}" for c in FACT_COLUMNS[2:])}
  FROM ordered GROUP BY player_uid, season)"""

LATEST_SNAPSHOT_SQL = """
WITH q AS (SELECT DISTINCT path, split_part(path, '/', 2) AS competition, split_part(path, '/', 3) AS label,
                  string_split(path, '/')[-1] AS file FROM quote_rows)
SELECT competition, max(label) AS snapshot, arg_max_null(path, label) AS path
FROM q WHERE file = 'quotazioni.xlsx' AND regexp_full_match(label, '[0-9]+') GROUP BY competition
"""

SCAN_SEASONS_SQL = f"WITH {HISTORY_CTE} SELECT path, competition, season, row_no, cells FROM seasons"

DATA_ROWS_SQL = f"""
SELECT path, row_no, len(cells) AS width
FROM (SELECT path, row_no, cells FROM quote_rows UNION ALL SELECT path, row_no, cells FROM stat_rows)
WHERE {_DATA_ROW}
"""

MAP_BY_HEADER_SQL = f"WITH {HISTORY_CTE} SELECT path, field, position FROM headers"

COERCE_OR_NULL_SQL = f"""
WITH {ANCHOR_CTE},
all_typed AS (
  SELECT path, row_no, {_int_or_null('cells[1]')} AS source_id, upper({_text('cells[2]')}) AS role,
         {_text('cells[4]')} AS name, {_text('cells[5]')} AS team,
         {_int_or_null('cells[6]', 'INTEGER')} AS price_current, {_int_or_null('cells[7]', 'INTEGER')} AS price_initial,
         {_int_or_null('cells[12]', 'INTEGER')} AS market_value
  FROM quote_rows WHERE {_DATA_ROW} AND len(cells) >= 12)
SELECT * FROM all_typed
"""

COERCE_OR_DEFAULT_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE}
SELECT path, row_no, season, source_id, name, team, rated_apps, mean_rating, source_score, goals, goals_conceded,
       pens_saved, pens_scored, pens_missed, assists, yellow_cards, red_cards, own_goals
FROM typed_h
"""

VALIDATE_ANCHOR_SQL = f"WITH {ANCHOR_CTE} SELECT path, row_no, valid, errors FROM anchor"

VALIDATE_HISTORY_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE}
SELECT path, row_no, season, source_id, name, team, valid, errors FROM history
"""

ID_CROSSWALK_SQL = f"WITH {ANCHOR_CTE} SELECT source_id, player_uid FROM crosswalk"

RESOLVE_BY_ID_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE}
SELECT path, row_no, season, source_id, name, player_uid, is_new FROM resolved
"""

UNMATCHED_RECORDS_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE}
SELECT path, row_no, source_id, name, team, season, player_uid FROM resolved WHERE is_new
"""

PROJECT_SEASON_FACT_SQL = f"WITH {ANCHOR_CTE}, {HISTORY_CTE} SELECT * FROM facts"

HISTORY_BUILD_SQL = f"WITH {ANCHOR_CTE}, {HISTORY_CTE}, {FACT_CTE} SELECT * FROM fact"

ANCHOR_BUILD_SQL = f"""
WITH {ANCHOR_CTE}
SELECT player_uid, '2025-26' AS season,
       arg_max_null(team, (path, row_no)) AS team, arg_max_null(role, (path, row_no)) AS role,
       arg_max_null(price_initial, (path, row_no)) AS price_initial, arg_max_null(price_current, (path, row_no)) AS price_current,
       arg_max_null(market_value, (path, row_no)) AS market_value
FROM anchor WHERE valid GROUP BY player_uid
"""

# Player dimension after the price list and the players minted by history.
DIM_PLAYER_CTE = f"""
anchor_players AS (
  SELECT player_uid, arg_min_null(name, (path, row_no)) AS name FROM anchor WHERE valid GROUP BY player_uid),
minted AS (
  SELECT player_uid, arg_min_null(name, (season, path, row_no)) AS name FROM resolved WHERE is_new
  GROUP BY player_uid),
dim_player AS (
  SELECT player_uid, name, lower(name) AS name_lower, NULL::DATE AS birth_date FROM anchor_players
  UNION ALL
  SELECT player_uid, name, lower(name), NULL::DATE FROM minted WHERE player_uid NOT IN (SELECT player_uid FROM anchor_players))"""

MERGE_INSERT_ONLY_SQL = f"WITH {ANCHOR_CTE}, {HISTORY_CTE}, {DIM_PLAYER_CTE} SELECT * FROM dim_player"

MERGE_COALESCE_SQL = f"""
WITH {ANCHOR_CTE}
SELECT player_uid, arg_min_null(name, (snapshot, path, row_no)) AS name, lower(arg_min_null(name, (snapshot, path, row_no))) AS name_lower,
       NULL::DATE AS birth_date
FROM kept_all WHERE len(errors) = 0 GROUP BY player_uid
"""

MERGE_OVERWRITE_SQL = f"""
WITH {ANCHOR_CTE}
SELECT player_uid, '2025-26' AS season,
       arg_max_null(team, (snapshot, path, row_no)) AS team, arg_max_null(role, (snapshot, path, row_no)) AS role,
       arg_max_null(price_initial, (snapshot, path, row_no)) AS price_initial,
       arg_max_null(price_current, (snapshot, path, row_no)) AS price_current,
       arg_max_null(market_value, (snapshot, path, row_no)) AS market_value
FROM kept_all WHERE len(errors) = 0 GROUP BY player_uid
"""

MERGE_DISTINCT_DIMENSION_SQL = f"WITH {ANCHOR_CTE} SELECT DISTINCT team, '2025-26' AS season FROM anchor WHERE valid"

# Earlier seasons loaded first, then every season again: a row of the second load
# is "last" for the latest-value columns, a row of the first load "first" for the rest.
MERGE_PARTIAL_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE},
two AS (
  SELECT *, 0 AS pass FROM facts WHERE season < (SELECT max(season) FROM facts)
  UNION ALL SELECT *, 1 FROM facts),
ordered AS (SELECT *, row_number() OVER (ORDER BY pass, season, path, row_no) AS ord FROM two)
SELECT player_uid, season,
       {", ".join(f"arg_max_null({c}, ord) AS {c}" if c in _FACT_LAST else f"arg_min_null({c}, ord) AS {c}" for c in FACT_COLUMNS[2:])}
FROM ordered GROUP BY player_uid, season
"""

LOAD_METRICS_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE}
SELECT 'anchor' AS source, count(*) AS parsed, NULL::BIGINT AS matched, NULL::BIGINT AS minted,
       count(*) FILTER (WHERE valid) AS inserted, count(*) FILTER (WHERE NOT valid) AS rejected FROM anchor
UNION ALL
SELECT 'history', (SELECT count(*) FROM history), count(*) FILTER (WHERE NOT is_new), count(*) FILTER (WHERE is_new),
       count(*), (SELECT count(*) FILTER (WHERE NOT valid) FROM history)
FROM resolved
"""

GATE_COVERAGE_SQL = f"""
WITH m AS ({LOAD_METRICS_SQL})
SELECT 'coverage' AS gate,
       CASE WHEN parsed = 0 THEN 0.0 ELSE 100.0 * inserted / parsed END AS coverage,
       CASE WHEN inserted = 0 THEN 0.0 ELSE 100.0 * matched / inserted END AS id_match_rate,
       CASE WHEN parsed = 0 THEN 0.0 ELSE 100.0 * inserted / parsed END >= 99 AS passed
FROM m WHERE source = 'history'
"""

QUARANTINE_REJECTS_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE}
SELECT 'anchor' AS source, path, row_no, '2025-26' AS season, source_id, name, team, errors FROM anchor WHERE NOT valid
UNION ALL
SELECT 'history', path, row_no, season, source_id, name, team, errors FROM history WHERE NOT valid
"""

STAGE_COUNTS_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE},
k AS (SELECT 'history' AS source, season FROM typed_h WHERE name IS NOT NULL AND team IS NOT NULL
      UNION ALL SELECT 'anchor', '2025-26' FROM anchor)
SELECT source, season, count(*) AS rows FROM k GROUP BY source, season
UNION ALL SELECT source, NULL, count(*) FROM k GROUP BY source
"""

RAW_STATUS_SQL = """
WITH r AS (SELECT path, row_no, error FROM quote_rows UNION ALL SELECT path, row_no, error FROM stat_rows)
SELECT path, split_part(path, '/', 1) AS kind, split_part(path, '/', 2) AS competition, split_part(path, '/', 3) AS label,
       string_split(path, '/')[-1] AS file, count(row_no) AS rows, count(error) = 0 AS readable,
       CASE split_part(path, '/', 1) WHEN 'quotes' THEN string_split(path, '/')[-1] = 'quotazioni.xlsx'
                                     WHEN 'stats' THEN string_split(path, '/')[-1] = 'stats.xlsx' ELSE false END AS is_expected
FROM r GROUP BY path
"""

CANONICAL_VERIFY_SQL = f"""
WITH d AS ({ANCHOR_BUILD_SQL}),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE team IS NULL OR role IS NULL) AS nulls,
             count(DISTINCT role) AS roles, array_to_string(list_sort(list(DISTINCT role)), ', ') AS detail FROM d),
u AS (SELECT count(*) AS dups FROM (SELECT player_uid FROM d GROUP BY player_uid, season HAVING count(*) > 1))
SELECT 'row_count' AS gate, '2025-26' AS "group", n AS observed, n BETWEEN 450 AND 650 AS passed, NULL AS detail FROM s
UNION ALL SELECT 'not_null', '2025-26', nulls, nulls = 0, NULL FROM s
UNION ALL SELECT 'distinct_roles', '2025-26', roles, roles >= 3, detail FROM s
UNION ALL SELECT 'unique_key', '2025-26', dups, dups = 0, NULL FROM u
"""

GATE_ROW_COUNT_SQL = f"""
WITH d AS ({ANCHOR_BUILD_SQL}),
e AS (SELECT unnest(['2025-26', '2024-25']) AS season)
SELECT 'row_count' AS gate, e.season AS "group", count(d.player_uid) AS observed, count(d.player_uid) BETWEEN 450 AND 650 AS passed
FROM e LEFT JOIN d USING (season) GROUP BY e.season
"""

GATE_NOT_NULL_SQL = f"""
WITH d AS ({MERGE_OVERWRITE_SQL})
SELECT 'not_null' AS gate, season AS "group", count(*) FILTER (WHERE team IS NULL OR role IS NULL) AS observed,
       count(*) FILTER (WHERE team IS NULL OR role IS NULL) = 0 AS passed
FROM d GROUP BY season
"""

GATE_DISTINCT_SQL = f"""
WITH d AS ({ANCHOR_BUILD_SQL})
SELECT 'distinct_roles' AS gate, season AS "group", count(DISTINCT role) AS observed, count(DISTINCT role) >= 3 AS passed,
       array_to_string(list_sort(list(DISTINCT role)), ', ') AS detail
FROM d GROUP BY season
"""

GATE_REFERENCES_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE}, {FACT_CTE}, {DIM_PLAYER_CTE}
SELECT 'references' AS gate, 'fact_season_agg' AS "group", count(*) AS observed, count(*) = 0 AS passed
FROM (SELECT DISTINCT player_uid FROM fact WHERE player_uid NOT IN (SELECT player_uid FROM dim_player))
UNION ALL
SELECT 'references', 'lineups', count(*), count(*) = 0
FROM (SELECT DISTINCT season, matchday, source_id FROM lineups l
      WHERE NOT EXISTS (SELECT 1 FROM match_ratings m WHERE m.season = l.season AND m.matchday = l.matchday AND m.source_id = l.source_id))
"""

SEASON_LOOKUP_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE}, {FACT_CTE}, {DIM_PLAYER_CTE}
SELECT f.player_uid, f.season, p.name, f.rated_apps, f.mean_rating, f.goals, f.assists
FROM fact f LEFT JOIN dim_player p USING (player_uid) WHERE f.season = '2024-25'
"""

RECENT_SEASONS_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE}, {FACT_CTE}
SELECT player_uid, season, rated_apps, mean_rating, goals FROM fact
WHERE season IN (SELECT DISTINCT season FROM fact ORDER BY season DESC LIMIT 4)
"""

FLAG_HOMONYMS_SQL = f"""
WITH {ANCHOR_CTE},
r AS (SELECT DISTINCT {name_key_sql('name')} AS name_key, source_id, team FROM anchor WHERE source_id IS NOT NULL AND source_id <> 0),
per_id AS (SELECT name_key, source_id, count(DISTINCT team) AS n FROM r GROUP BY ALL),
per_team AS (SELECT name_key, team, count(DISTINCT source_id) AS n FROM r GROUP BY ALL)
SELECT name_key, count(DISTINCT source_id) AS ids, (SELECT count(*) FROM per_team t WHERE t.name_key = r.name_key) AS teams,
       CASE WHEN (SELECT max(n) FROM per_id i WHERE i.name_key = r.name_key) = 1
             AND (SELECT max(n) FROM per_team t WHERE t.name_key = r.name_key) = 1 THEN 'team' ELSE 'flagged' END AS status
FROM r GROUP BY name_key HAVING count(DISTINCT source_id) > 1
"""

APPLY_ALIAS_OVERRIDES_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE},
w AS (SELECT source_key, arg_max_null(player_uid, (manual, recorded_at, player_uid)) AS uid,
             arg_max_null(manual, (manual, recorded_at, player_uid)) AS manual
      FROM alias_links WHERE source = 'stats' GROUP BY source_key)
SELECT r.path, r.row_no, r.source_id, coalesce(w.uid, r.player_uid) AS player_uid,
       CASE WHEN w.uid IS NOT NULL THEN CASE WHEN w.manual THEN 'manual' ELSE 'auto' END
            WHEN r.is_new THEN 'minted' ELSE 'id' END AS origin
FROM resolved r LEFT JOIN w ON w.source_key = r.source_id::VARCHAR
"""

NORMALIZE_NAMES_SQL = f"""
SELECT DISTINCT name, {name_key_sql('name')} AS name_key, lower(trim(name)) AS name_lower
FROM match_ratings WHERE name IS NOT NULL
"""

ASSIGN_UIDS_SQL = f"""
WITH {ANCHOR_CTE},
all_typed AS (
  SELECT path, row_no, {_int_or_null('cells[1]')} AS source_id, upper({_text('cells[2]')}) AS role,
         {_text('cells[4]')} AS name, {_text('cells[5]')} AS team,
         {_int_or_null('cells[6]', 'INTEGER')} AS price_current, {_int_or_null('cells[7]', 'INTEGER')} AS price_initial
  FROM quote_rows WHERE {_DATA_ROW} AND len(cells) >= 12)
SELECT path, row_no, source_id, name, {uid_sql('name')} AS player_uid FROM all_typed
WHERE name IS NOT NULL AND team IS NOT NULL AND price_current IS NOT NULL AND price_initial IS NOT NULL
  AND role IN ('P', 'D', 'C', 'A')
"""

PRICE_MOVEMENTS_SQL = f"""
WITH {ANCHOR_CTE},
d AS (SELECT competition, snapshot, source_id, arg_max_null(price_current, row_no) AS current_price
      FROM kept_all WHERE len(errors) = 0 AND source_id IS NOT NULL GROUP BY ALL)
SELECT *, lag(current_price) OVER w AS previous_price, current_price - lag(current_price) OVER w AS change
FROM d WINDOW w AS (PARTITION BY competition, source_id ORDER BY snapshot)
"""

MATCH_CANDIDATES_SQL = f"""
WITH {ANCHOR_CTE},
d AS ({ANCHOR_BUILD_SQL}),
p AS (SELECT player_uid, arg_min_null(name, (path, row_no)) AS name FROM anchor WHERE valid GROUP BY player_uid)
SELECT p.name, lower(trim(d.team)) AS team, max(p.player_uid) AS player_uid
FROM p JOIN d USING (player_uid) GROUP BY 1, 2
"""

EXPORT_UNMATCHED_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE}
SELECT source_id, name, team, season, player_uid FROM resolved WHERE is_new
"""

# The player-season dimension kept current from every drop: the row with the
# greatest (snapshot, path, row_no) wins, with its snapshot.
SNAPSHOT_INGEST_SQL = f"""
WITH {ANCHOR_CTE}
SELECT player_uid, '2025-26' AS season,
       arg_max_null(team, (snapshot, path, row_no)) AS team, arg_max_null(role, (snapshot, path, row_no)) AS role,
       arg_max_null(price_initial, (snapshot, path, row_no)) AS price_initial,
       arg_max_null(price_current, (snapshot, path, row_no)) AS price_current,
       arg_max_null(market_value, (snapshot, path, row_no)) AS market_value,
       max(snapshot) AS snapshot
FROM kept_all WHERE len(errors) = 0 GROUP BY player_uid
"""

# The default question on the stored tables: each team's roles, and what is known of them from last season.
QUERY_CANONICAL_SQL = f"""
SELECT d.team, d.role, count(*) AS players, sum(d.price_current)::BIGINT AS price,
       count(f.player_uid) AS known, coalesce(sum(f.goals), 0)::BIGINT AS goals
FROM ({ANCHOR_BUILD_SQL}) d
LEFT JOIN ({HISTORY_BUILD_SQL}) f ON f.player_uid = d.player_uid AND f.season = '2024-25'
GROUP BY d.team, d.role
"""
