"""Reference SQL (DuckDB dialect) for the league managers' jobs, used to test them."""

from pitchlake.plans import league_sql as LS
from pitchlake.plans.matchday_sql import MATCHDAY_FACT_CTE, PLAYER_MATCHDAY_SCORES_SQL
from pitchlake.plans.scoring_sql import SEASON_FACTS_PUBLISH_SQL
from pitchlake.plans.staging_sql import ANCHOR_BUILD_SQL, ANCHOR_CTE

TRANSFER_ACTIVITY_SQL = """
WITH s AS (SELECT league, manager, source_id, bool_or(season = '2024-25') AS old, bool_or(season = '2025-26') AS new
           FROM rosters WHERE season IN ('2024-25', '2025-26') GROUP BY ALL)
SELECT league, '2025-26' AS season, manager, count(*) FILTER (WHERE old AND new) AS n_kept,
       count(*) FILTER (WHERE new AND NOT old) AS n_joined, count(*) FILTER (WHERE old AND NOT new) AS n_left,
       coalesce(list(source_id ORDER BY source_id) FILTER (WHERE new AND NOT old), []) AS joined_ids,
       coalesce(list(source_id ORDER BY source_id) FILTER (WHERE old AND NOT new), []) AS left_ids
FROM s GROUP BY league, manager
"""

# Players with a rated matchday and a known role: role, rated matchdays and points per season.
_SEASON_POINTS_CTE = f"""
{MATCHDAY_FACT_CTE},
sp AS (
  SELECT f.season, f.source_id, upper(trim(arg_max_null(f.role, f.matchday))) AS role,
         count(*) FILTER (WHERE f.status = 'rated') AS rated, round(coalesce(sum(p.points), 0), 3) AS points
  FROM fact f JOIN ({PLAYER_MATCHDAY_SCORES_SQL}) p USING (source_id, season, matchday) GROUP BY ALL
  HAVING rated > 0 AND role IN ('P', 'D', 'C', 'A'))"""

FREE_AGENTS_SQL = f"""
WITH {_SEASON_POINTS_CTE},
free AS (SELECT l.league, sp.* FROM (SELECT DISTINCT league, season FROM rosters) l JOIN sp USING (season)
         WHERE NOT EXISTS (SELECT 1 FROM rosters r WHERE r.league = l.league AND r.season = l.season AND r.source_id = sp.source_id))
SELECT league, season, role, row_number() OVER (PARTITION BY league, season, role ORDER BY points DESC, source_id) AS rank, source_id, rated, points
FROM free QUALIFY rank <= 10
"""

AUCTION_VALUES_SQL = f"""
WITH {_SEASON_POINTS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY season, role ORDER BY points DESC) AS k,
             CASE role WHEN 'P' THEN 31 WHEN 'A' THEN 61 ELSE 81 END AS first_left FROM sp),
s AS (SELECT *, greatest(points - coalesce(max(points) FILTER (WHERE k = first_left) OVER w, min(points) OVER w), 0) AS surplus
      FROM r WINDOW w AS (PARTITION BY season, role))
SELECT season, source_id, role, points, surplus,
       CASE WHEN sum(surplus) OVER (PARTITION BY season) > 0 THEN 1 + 4750 * surplus / sum(surplus) OVER (PARTITION BY season) ELSE 1 END AS value
FROM s
"""

# Every fixture side with its own total, its full total, goals and league points.
_SIDES_CTE = f"""
pp AS (SELECT league, season, matchday, manager, sum(coalesce(points, 0)) AS pts
       FROM ({LS.APPLY_SUBSTITUTIONS_SQL}) LEFT JOIN ({PLAYER_MATCHDAY_SCORES_SQL}) USING (source_id, season, matchday) GROUP BY ALL),
own AS (SELECT league, season, matchday, manager, pts + d.modifier + c.modifier + b.bonus AS own FROM pp
        JOIN ({LS.DEFENCE_MODIFIER_SQL}) d USING (league, season, matchday, manager)
        JOIN ({LS.CAPTAIN_MODIFIER_SQL}) c USING (league, season, matchday, manager)
        JOIN ({LS.FAIR_PLAY_BONUS_SQL}) b USING (league, season, matchday, manager)),
fx AS (SELECT m.*, f.is_neutral FROM ({LS.MIDFIELD_MODIFIER_SQL}) m
       JOIN (SELECT DISTINCT ON (league, season, matchday, home) * FROM fixtures) f USING (league, season, matchday, home)),
s1 AS (SELECT league, season, matchday, home AS manager, away AS opponent, home_mod + CASE WHEN is_neutral THEN 0 ELSE 2 END AS extra FROM fx
       UNION ALL SELECT league, season, matchday, away, home, away_mod FROM fx),
s2 AS (SELECT s1.*, round(coalesce(own, 0), 3) AS own, CASE WHEN own IS NULL THEN 0 ELSE round(own + extra, 3) END AS total
       FROM s1 LEFT JOIN own USING (league, season, matchday, manager))"""


def _goals(own: str, other: str) -> str:
    return f"greatest(CASE WHEN {own} < 66 THEN 0 ELSE 1 + floor(({own} - 66) / 6) END, CASE WHEN {own} > 60 AND {other} < 60 THEN 1 ELSE 0 END)"


def _won(own: str, other: str) -> str:
    return f"CASE WHEN {_goals(own, other)} > {_goals(other, own)} THEN 3 WHEN {_goals(own, other)} = {_goals(other, own)} THEN 1 ELSE 0 END"


_DAYS_CTE = f"""{_SIDES_CTE},
days AS (SELECT a.league, a.season, a.matchday, a.manager, sum({_won('a.total', 'b.total')}) AS points, sum(a.total) AS total, max(a.own) AS own
         FROM s2 a JOIN s2 b ON b.league = a.league AND b.season = a.season AND b.matchday = a.matchday AND b.manager = a.opponent AND b.opponent = a.manager
         GROUP BY ALL)"""

MANAGER_FORM_SQL = f"""
WITH {_DAYS_CTE}
SELECT league, season, matchday, manager, count(*) OVER w AS window_n, (sum(points) OVER w)::BIGINT AS form_points, sum(total) OVER w AS form_total
FROM days WINDOW w AS (PARTITION BY league, season, manager ORDER BY matchday ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""



def _season_table(rule_set: str) -> str:
    days = _DAYS_CTE.replace("rule_set = 'league'", f"rule_set = '{rule_set}'")
    return f"""(WITH {days}
      SELECT '{rule_set}' AS rule_set, league, season, manager, sum(points)::BIGINT AS points, round(sum(total), 3) AS total FROM days GROUP BY ALL)"""


# The final table under each shipped rule set, all others in the table left out.
RULE_CHANGE_STANDINGS_SQL = f"""
WITH t AS ({' UNION ALL '.join(map(_season_table, ('standard', 'league', 'no_pen_double', 'attacking')))}),
p AS (SELECT *, rank() OVER (PARTITION BY rule_set, league, season ORDER BY points DESC, total DESC) AS place
      FROM t WHERE rule_set IN (SELECT rule_set FROM rule_sets))
SELECT *, max(place) FILTER (WHERE rule_set = 'league') OVER (PARTITION BY league, season, manager) - place AS places_gained FROM p
"""

# Every manager meets every other one.
SCHEDULE_LUCK_SQL = f"""
WITH {_DAYS_CTE},
e AS (SELECT a.league, a.season, a.matchday, a.manager, avg({_won('a.own', 'b.own')}) AS expected
      FROM days a JOIN days b ON b.league = a.league AND b.season = a.season AND b.matchday = a.matchday AND b.manager <> a.manager GROUP BY ALL)
SELECT league, season, manager, count(*) AS matchdays, sum(points)::BIGINT AS points, sum(expected) AS expected_points, sum(points) - sum(expected) AS luck
FROM days JOIN e USING (league, season, matchday, manager) GROUP BY ALL
"""

AUCTION_REVIEW_SQL = f"""
WITH bought AS (SELECT league, season, manager, source_id, max(coalesce(price, 0)) AS price FROM rosters GROUP BY ALL),
g AS (SELECT b.*, coalesce(value, 0) AS worth, round(coalesce(value, 0) - price, 6) AS gain
      FROM bought b LEFT JOIN ({AUCTION_VALUES_SQL}) USING (season, source_id))
SELECT league, season, manager, count(*) AS players, sum(price)::BIGINT AS paid, sum(worth) AS worth, sum(worth) - sum(price) AS gain,
       arg_max(source_id, (gain, -source_id)) AS best_buy, max(gain) AS best_gain,
       arg_min(source_id, (gain, source_id)) AS worst_buy, min(gain) AS worst_gain
FROM g GROUP BY ALL
"""

AUCTION_SHEET_SQL = f"""
WITH facts AS MATERIALIZED ({SEASON_FACTS_PUBLISH_SQL}),
names AS (WITH {ANCHOR_CTE} SELECT player_uid, arg_min_null(name, (path, row_no)) AS name FROM anchor WHERE valid GROUP BY player_uid),
past AS (SELECT player_uid, count(*) AS seasons, sum(rated_apps)::BIGINT AS apps, sum(mean_rating * rated_apps) / sum(rated_apps) AS mean_rating,
                sum(league_score * rated_apps) / sum(rated_apps) AS league_score, max(season) AS last_season, arg_max_null(league_score, season) AS last_score
         FROM facts WHERE rated_apps > 0 AND season IN (SELECT DISTINCT season FROM facts WHERE season < '2025-26' ORDER BY season DESC LIMIT 4)
         GROUP BY player_uid)
SELECT d.player_uid, name, team, role, price_current, market_value, coalesce(seasons, 0) AS seasons, coalesce(apps, 0) AS apps,
       mean_rating, league_score, last_season, last_score
FROM ({ANCHOR_BUILD_SQL}) d JOIN names USING (player_uid) LEFT JOIN past USING (player_uid)
"""

# Players ranked within their role, every formation tried, and the best one's players listed.
RECOMMENDED_LINEUPS_SQL = f"""
WITH {MATCHDAY_FACT_CTE},
f AS (SELECT source_id, rating, points FROM fact JOIN ({PLAYER_MATCHDAY_SCORES_SQL}) USING (source_id, season, matchday) WHERE season = '2025-26'),
n AS (SELECT count(DISTINCT matchday) AS days FROM fact WHERE season = '2025-26'),
form AS (SELECT source_id, round(sum(points) / any_value(days), 6) AS expected, round(avg(rating), 6) AS mean FROM f, n GROUP BY source_id),
own AS (SELECT league, season, manager, source_id, ['P', 'D', 'C', 'A'][min(list_position(['P', 'D', 'C', 'A'], role))] AS role
        FROM rosters WHERE season = '2025-26' AND role IN ('P', 'D', 'C', 'A') GROUP BY ALL),
r AS (SELECT own.*, coalesce(expected, 0) AS expected, mean, row_number() OVER (PARTITION BY league, manager, role ORDER BY coalesce(expected, 0) DESC, source_id) AS k
      FROM own LEFT JOIN form USING (source_id)),
shapes AS (SELECT d, c, 10 - d - c AS a FROM range(3, 6) t(d), range(3, 6) u(c) WHERE 10 - d - c BETWEEN 1 AND 3),
s AS (SELECT r.*, d, c, CASE role WHEN 'P' THEN 1 WHEN 'D' THEN d WHEN 'C' THEN c ELSE a END AS first, k <= first AS starts FROM r, shapes),
best AS (SELECT league, manager, d, c FROM s WHERE starts GROUP BY league, manager, d, c HAVING count(*) = 11
         QUALIFY row_number() OVER (PARTITION BY league, manager ORDER BY round(sum(expected), 6) DESC, d DESC, c DESC) = 1),
p AS (SELECT s.* FROM s JOIN best USING (league, manager, d, c) WHERE k <= first + CASE role WHEN 'P' THEN 1 ELSE 2 END)
SELECT league, season, manager, source_id, role,
       CASE WHEN NOT starts THEN row_number() OVER (PARTITION BY league, manager, starts ORDER BY expected DESC, source_id) END::INTEGER AS bench_order,
       starts AND row_number() OVER (PARTITION BY league, manager, starts ORDER BY mean DESC NULLS LAST, source_id) = 1 AS is_captain, expected
FROM p
"""

# Every line-up's points so far, its starters without a delivery, and the latest news of it.
LIVE_SCORE_STREAM_SQL = f"""
WITH {MATCHDAY_FACT_CTE},
pts AS (SELECT league, season, matchday, manager, round(sum(coalesce(points, 0)), 3) AS total
        FROM ({LS.APPLY_SUBSTITUTIONS_SQL}) LEFT JOIN ({PLAYER_MATCHDAY_SCORES_SQL}) USING (source_id, season, matchday) GROUP BY ALL),
news AS (SELECT league, season, matchday, manager, count(DISTINCT e.source_id) FILTER (WHERE starter AND f.source_id IS NULL) AS waiting,
                greatest(max(submitted_at), max(published_at)) AS updated_at
         FROM ({LS.EFFECTIVE_LINEUPS_SQL}) e LEFT JOIN fact f USING (source_id, season, matchday) GROUP BY ALL)
SELECT league, season, matchday, manager, coalesce(total, 0) AS total, waiting, updated_at
FROM news LEFT JOIN pts USING (league, season, matchday, manager)
"""
