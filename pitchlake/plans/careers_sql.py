"""Reference SQL (DuckDB dialect) for the jobs that follow players and teams, used to test them."""

from pitchlake.plans.matchday_sql import MATCHDAY_FACT_CTE, MATCHDAY_ROLLUP_SQL
from pitchlake.plans.staging_sql import ANCHOR_CTE, APPLY_ALIAS_OVERRIDES_SQL, HISTORY_CTE, name_key_sql, uid_sql

PLAYER_SEASON_HISTORY_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE},
r AS (SELECT o.player_uid, h.season, h.name, h.team, 0 AS listed, h.path, h.row_no
      FROM ({APPLY_ALIAS_OVERRIDES_SQL}) o JOIN resolved h USING (path, row_no)
      UNION ALL SELECT player_uid, '2025-26', name, team, 1, path, row_no FROM anchor WHERE valid),
s AS (SELECT player_uid, season, name, team FROM r QUALIFY row_number() OVER (PARTITION BY player_uid, season ORDER BY listed DESC, path DESC, row_no DESC) = 1),
p AS (SELECT *, lag(season) OVER w AS previous_season, lag(name) OVER w AS previous_name, lag(team) OVER w AS previous_team
      FROM s WINDOW w AS (PARTITION BY player_uid ORDER BY season))
SELECT *, CASE WHEN previous_season IS NOT NULL THEN {name_key_sql('name')} <> {name_key_sql('previous_name')} END AS renamed,
       CASE WHEN previous_season IS NOT NULL THEN lower(team) <> lower(previous_team) END AS transferred
FROM p
"""

PLAYER_LISTING_PERIODS_SQL = f"""
WITH {ANCHOR_CTE},
v AS (SELECT * FROM kept_all WHERE len(errors) = 0),
l AS (SELECT * FROM v WHERE source_id <> 0 QUALIFY row_number() OVER (PARTITION BY competition, source_id, snapshot ORDER BY row_no DESC) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY competition, source_id ORDER BY snapshot)
              - row_number() OVER (PARTITION BY competition, source_id, lower(team), role ORDER BY snapshot) AS island FROM l)
SELECT competition, source_id, min(snapshot) AS valid_from, max(snapshot) AS valid_to, arg_min(team, snapshot) AS team, role, count(*) AS listings,
       max(snapshot) = (SELECT max(snapshot) FROM v WHERE v.competition = n.competition) AS is_current
FROM n GROUP BY competition, source_id, lower(team), role, island
"""

TEAM_SEASON_STRENGTH_SQL = f"""
WITH {MATCHDAY_FACT_CTE},
f AS (SELECT * REPLACE (upper(trim(team)) AS team, upper(trim(role)) AS role) FROM fact WHERE trim(team) <> ''),
k AS (SELECT team, season, matchday, coalesce(sum(goals_conceded), 0) AS conceded, coalesce(bool_or(clean_sheet), false) AS clean FROM f WHERE role = 'P' GROUP BY ALL),
ks AS (SELECT team, season, sum(conceded)::BIGINT AS goals_against, count(*) FILTER (WHERE clean AND conceded = 0) AS clean_sheets FROM k GROUP BY ALL),
t AS (SELECT team, season, count(DISTINCT matchday) FILTER (WHERE rating IS NOT NULL) AS matchdays, avg(rating) AS mean_rating,
             coalesce(sum(goals), 0)::BIGINT AS goals_for FROM f GROUP BY ALL)
SELECT t.*, goals_against, clean_sheets FROM t LEFT JOIN ks USING (team, season)
"""

FEED_HISTORY_AUDIT_SQL = f"""
WITH {ANCHOR_CTE}, {HISTORY_CTE},
h AS (SELECT * FROM history WHERE valid AND source_id <> 0 QUALIFY row_number() OVER (PARTITION BY season, source_id ORDER BY path DESC, row_no DESC) = 1),
f AS (SELECT * FROM ({MATCHDAY_ROLLUP_SQL}) WHERE source_id <> 0),
d AS (SELECT season, source_id, CASE WHEN h.path IS NULL THEN 'feed' WHEN f.rated IS NULL THEN 'history' ELSE 'both' END AS found_in,
             f.rated - h.rated_apps AS apps_diff, f.goals - h.goals AS goals_diff, f.assists - h.assists AS assists_diff,
             f.yellow_cards - h.yellow_cards AS yellow_cards_diff, f.red_cards - h.red_cards AS red_cards_diff, f.own_goals - h.own_goals AS own_goals_diff,
             CASE WHEN h.rated_apps > 0 AND f.rated > 0 THEN round(f.mean_rating - h.mean_rating, 6) END AS rating_diff
      FROM h FULL JOIN f USING (season, source_id))
SELECT *, found_in = 'both' AND apps_diff = 0 AND goals_diff = 0 AND assists_diff = 0 AND yellow_cards_diff = 0 AND red_cards_diff = 0
          AND own_goals_diff = 0 AND coalesce(abs(rating_diff) < 0.01, true) IS TRUE AS agrees
FROM d
"""

_VALUES = ("team", "role", "rating", "score", "goals", "assists", "booked", "sent_off", "goals_conceded", "clean_sheet")
MATCHDAY_FACT_BUILD_SQL = f"""
WITH {ANCHOR_CTE}, {MATCHDAY_FACT_CTE},
named AS (SELECT source_id, arg_max(name, (season, matchday)) AS name FROM fact WHERE trim(name) <> '' GROUP BY source_id),
ids AS (SELECT DISTINCT f.source_id, coalesce(x.player_uid, CASE WHEN n.name IS NOT NULL THEN {uid_sql('n.name')} END) AS player_uid
        FROM fact f LEFT JOIN crosswalk x USING (source_id) LEFT JOIN named n USING (source_id))
SELECT player_uid, season, matchday, {", ".join(f"arg_max_null({c}, (published_at, source_id)) AS {c}" for c in _VALUES)},
       arg_max(status = 'unrated', (published_at, source_id)) AS is_unrated, count(DISTINCT source_id) AS source_ids
FROM fact JOIN ids USING (source_id) WHERE player_uid IS NOT NULL GROUP BY player_uid, season, matchday
"""
