"""Reference SQL (DuckDB dialect) for the scoring jobs, used to test them.

Rounding to 3 places uses printf, which rounds the exact binary value half to
even like Python's round()."""

from pitchlake.plans.staging_sql import ANCHOR_CTE, FACT_CTE, HISTORY_CTE

_SUM = (
    "coalesce(goals * w.goal, 0) + coalesce({assist}, 0) + coalesce(yellow_cards * w.yellow_card, 0)"
    " + coalesce(red_cards * w.red_card, 0) + coalesce(own_goals * w.own_goal, 0) + coalesce(pens_scored * w.pen_scored, 0)"
    " + coalesce(pens_missed * w.pen_missed, 0) + coalesce(pens_saved * w.pen_saved, 0)"
    " + coalesce(goals_conceded * w.goal_conceded, 0) + coalesce(clean_sheets * w.clean_sheet, 0)"
)
_PLAIN = _SUM.format(assist="assists * w.assist")
_TIERED = _SUM.format(
    assist="CASE WHEN assists_soft IS NOT NULL OR assists_classic IS NOT NULL OR assists_gold IS NOT NULL "
    "THEN coalesce(assists_soft * w.assist_soft, 0) + coalesce(assists_classic * w.assist_classic, 0) "
    "+ coalesce(assists_gold * w.assist_gold, 0) ELSE assists * w.assist END"
)


def _score(total: str) -> str:
    return f"printf('%.3f', CASE WHEN rated_apps > 0 THEN mean_rating + ({total}) / rated_apps ELSE mean_rating END)::DOUBLE"


_FACTS = f"{ANCHOR_CTE}, {HISTORY_CTE}, {FACT_CTE}"

SCORE_WITH_RULES_SQL = f"""
WITH {_FACTS}
SELECT player_uid, season, rule_set, {_score(_PLAIN)} AS score FROM fact, rule_sets w
"""

_STANDARD = (
    "(SELECT 3.0 AS goal, 1.0 AS assist, -0.5 AS yellow_card, -1.0 AS red_card, -2.0 AS own_goal, 3.0 AS pen_scored,"
    " -3.0 AS pen_missed, 3.0 AS pen_saved, -1.0 AS goal_conceded, 1.0 AS clean_sheet) w"
)

SCORE_STANDARD_SQL = f"""
WITH {_FACTS}
SELECT player_uid, season, {_score(_PLAIN)} AS score, source_score FROM fact, {_STANDARD}
"""

SCORE_TIERED_ASSISTS_SQL = f"""
WITH {_FACTS}
SELECT player_uid, season, {_score(_TIERED)} AS league_score FROM fact, (SELECT * FROM rule_sets WHERE rule_set = 'league') w
"""

RECONCILE_SCORES_SQL = f"""
WITH {_FACTS},
g AS (SELECT season, abs({_score(_PLAIN)} - source_score) AS gap FROM fact, {_STANDARD} WHERE rated_apps > 0)
SELECT season, count(*) AS n, avg(gap) AS mean_gap, max(gap) AS max_gap, avg((gap < 0.1)::INTEGER) AS share_close,
       count(*) FILTER (WHERE gap >= 0.1) AS outliers, avg(gap) <= 0.05 AS passed
FROM g GROUP BY season
UNION ALL
SELECT NULL, count(*), avg(gap), max(gap), avg((gap < 0.1)::INTEGER), count(*) FILTER (WHERE gap >= 0.1), avg(gap) <= 0.05
FROM g HAVING count(*) > 0
"""

TOP_PLAYERS_BY_RULE_SET_SQL = f"""
WITH s AS ({SCORE_WITH_RULES_SQL.replace("FROM fact, rule_sets w", "FROM fact, rule_sets w WHERE rated_apps >= 10")}),
r AS (SELECT *, row_number() OVER (PARTITION BY rule_set, season ORDER BY score DESC, player_uid) AS rank FROM s)
SELECT rule_set, season, rank::INTEGER AS rank, player_uid, score FROM r WHERE rank <= 10
"""

# History rows under the players that aliases name, before they are merged into facts.
_LINKED, _PROJECTED = HISTORY_CTE.split("facts AS (")
_ALIASED = f"""{_LINKED}
wins AS (SELECT source_key, arg_max_null(player_uid, (manual, recorded_at, player_uid)) AS uid FROM alias_links WHERE source = 'stats' GROUP BY source_key),
named AS (SELECT r.* REPLACE (coalesce(uid, r.player_uid) AS player_uid) FROM resolved r LEFT JOIN wins ON source_key = r.source_id::VARCHAR),
facts AS ({_PROJECTED.replace("FROM resolved", "FROM named")}"""

SEASON_FACTS_PUBLISH_SQL = f"""
WITH {ANCHOR_CTE}, {_ALIASED}, {FACT_CTE},
checks AS (SELECT (SELECT 100.0 * count(*) FILTER (WHERE valid) / count(*) >= 99 FROM history)
                  AND coalesce((SELECT avg(abs({_score(_PLAIN)} - source_score)) <= 0.05 FROM fact, {_STANDARD} WHERE rated_apps > 0), false)
                  AND NOT EXISTS (SELECT 1 FROM fact WHERE rated_apps IS NULL) AS published)
SELECT fact.* REPLACE ({_score(_TIERED)} AS league_score), published
FROM fact, (SELECT * FROM rule_sets WHERE rule_set = 'league') w, checks
"""
