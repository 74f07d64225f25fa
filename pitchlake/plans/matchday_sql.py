"""Reference SQL (DuckDB dialect) for the rating-feed jobs, used to test them.

Each statement reads the raw tables as views named after them."""

# The de-duplicated matchday fact: per key the delivery published last.
MATCHDAY_FACT_CTE = """
fact AS (
  SELECT * EXCLUDE (rn),
         CASE WHEN rating IS NOT NULL THEN 'rated' WHEN is_unrated THEN 'unrated' ELSE 'absent' END AS status
  FROM (SELECT *, row_number() OVER (
          PARTITION BY source_id, season, matchday
          ORDER BY published_at DESC, name DESC NULLS LAST, team DESC NULLS LAST, role DESC NULLS LAST,
                   rating DESC NULLS LAST, is_unrated DESC NULLS LAST, score DESC NULLS LAST, goals DESC NULLS LAST,
                   assists DESC NULLS LAST, pens_scored DESC NULLS LAST, pens_missed DESC NULLS LAST,
                   pens_saved DESC NULLS LAST, own_goals DESC NULLS LAST, booked DESC NULLS LAST,
                   sent_off DESC NULLS LAST, goals_conceded DESC NULLS LAST, clean_sheet DESC NULLS LAST) AS rn
        FROM match_ratings)
  WHERE rn = 1
)"""

MATCHDAY_FACT_SQL = f"""
WITH {MATCHDAY_FACT_CTE}
SELECT source_id, season, matchday, name, team, role, rating, score, status, goals, assists,
       booked, sent_off, goals_conceded, clean_sheet, published_at
FROM fact
"""

MATCHDAY_ROLLUP_SQL = f"""
WITH {MATCHDAY_FACT_CTE}
SELECT source_id, season,
       count(*) FILTER (WHERE status = 'rated') AS rated,
       count(*) FILTER (WHERE status = 'unrated') AS unrated,
       count(*) FILTER (WHERE status = 'absent') AS absent,
       avg(rating) FILTER (WHERE status = 'rated') AS mean_rating,
       avg(score) FILTER (WHERE status = 'rated') AS mean_score,
       coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(assists), 0)::BIGINT AS assists,
       coalesce(sum(own_goals), 0)::BIGINT AS own_goals,
       coalesce(sum(pens_scored), 0)::BIGINT AS pens_scored,
       coalesce(sum(pens_missed), 0)::BIGINT AS pens_missed,
       coalesce(sum(pens_saved), 0)::BIGINT AS pens_saved,
       coalesce(sum(goals_conceded), 0)::BIGINT AS goals_conceded,
       count(*) FILTER (WHERE booked) AS yellow_cards,
       count(*) FILTER (WHERE sent_off) AS red_cards,
       count(*) FILTER (WHERE clean_sheet) AS clean_sheets
FROM fact GROUP BY source_id, season
"""

TEAM_MATCHDAY_SUMMARY_SQL = f"""
WITH {MATCHDAY_FACT_CTE}
SELECT upper(trim(team)) AS team, season, matchday,
       count(rating) AS rated, avg(rating) AS mean_rating,
       coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(assists), 0)::BIGINT AS assists,
       count(*) FILTER (WHERE booked) AS booked, count(*) FILTER (WHERE sent_off) AS sent_off
FROM fact WHERE team IS NOT NULL AND trim(team) <> ''
GROUP BY 1, 2, 3
"""

# Points of a rated matchday row under the 'league' rule set, rounded like Python's round(x, 3).
PLAYER_MATCHDAY_SCORES_SQL = f"""
WITH {MATCHDAY_FACT_CTE},
w AS (SELECT * FROM rule_sets WHERE rule_set = 'league')
SELECT source_id, season, matchday, status,
  CASE WHEN status = 'rated' THEN printf('%.3f',
      rating + coalesce(goals * w.goal, 0) + coalesce(assists * w.assist, 0) + coalesce(own_goals * w.own_goal, 0)
      + coalesce(pens_scored * w.pen_scored, 0) + coalesce(pens_missed * w.pen_missed, 0)
      + coalesce(pens_saved * w.pen_saved, 0) + coalesce(goals_conceded * w.goal_conceded, 0)
      + CASE WHEN booked THEN w.yellow_card ELSE 0 END + CASE WHEN sent_off THEN w.red_card ELSE 0 END
      + CASE WHEN fact.clean_sheet THEN w.clean_sheet ELSE 0 END)::DOUBLE END AS points
FROM fact, w
"""

RATING_CORRECTION_AUDIT_SQL = """
WITH per_key AS (
  SELECT season, matchday, source_id, count(*) AS deliveries,
         count(DISTINCT (season, matchday, source_id, name, team, role, rating, is_unrated, score, goals, assists,
                         pens_scored, pens_missed, pens_saved, own_goals, booked, sent_off, goals_conceded,
                         clean_sheet, published_at)) AS distinct_rows,
         min(published_at) AS first_published, max(published_at) AS last_published
  FROM match_ratings GROUP BY ALL
)
SELECT season, matchday, sum(deliveries)::BIGINT AS deliveries, (sum(deliveries) - sum(distinct_rows))::BIGINT AS repeats,
       count(source_id) AS players, count(*) FILTER (WHERE distinct_rows > 1) AS corrected,
       min(first_published) AS first_published, max(last_published) AS last_published,
       epoch_us(max(last_published) - min(first_published)) / 3600e6 AS span_hours
FROM per_key GROUP BY season, matchday
"""

COLUMN_AVAILABILITY_SQL = """
WITH c AS (
  SELECT count(season) AS season, count(matchday) AS matchday, count(source_id) AS source_id, count(name) AS name,
         count(team) AS team, count(role) AS role, count(rating) AS rating, count(is_unrated) AS is_unrated,
         count(score) AS score, count(goals) AS goals, count(assists) AS assists, count(pens_scored) AS pens_scored,
         count(pens_missed) AS pens_missed, count(pens_saved) AS pens_saved, count(own_goals) AS own_goals,
         count(booked) AS booked, count(sent_off) AS sent_off, count(goals_conceded) AS goals_conceded,
         count(clean_sheet) AS clean_sheet, count(published_at) AS published_at,
         count(*) FILTER (WHERE rating IS NOT NULL AND score IS NOT NULL AND rating <> score) AS rating_vs_score
  FROM match_ratings
)
SELECT "column", non_null::BIGINT AS non_null, non_null > 0 AS available
FROM c UNPIVOT (non_null FOR "column" IN (COLUMNS(*)))
"""

GATE_UNIQUE_SQL = """
SELECT 'unique_key' AS gate, 'match_ratings' AS "group", count(*) AS observed, count(*) = 0 AS passed
FROM (SELECT source_id, season, matchday FROM match_ratings GROUP BY ALL HAVING count(*) > 1)
"""

PLAYER_FORM_ROLLING_SQL = f"""
WITH s AS ({PLAYER_MATCHDAY_SCORES_SQL}),
r AS (SELECT s.*, f.rating FROM s JOIN ({MATCHDAY_FACT_SQL}) f USING (source_id, season, matchday) WHERE s.status = 'rated')
SELECT source_id, season, matchday,
       count(*) OVER w::INTEGER AS window_n, avg(rating) OVER w AS form_rating, avg(points) OVER w AS form_points
FROM r WINDOW w AS (PARTITION BY source_id, season ORDER BY matchday ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

RATING_DISTRIBUTION_SQL = f"""
WITH {MATCHDAY_FACT_CTE},
rated AS (SELECT * FROM fact WHERE rating IS NOT NULL),
g AS (
  SELECT source_id, season, upper(trim(arg_max(role, matchday))) AS role, count(*) AS n, avg(rating) AS mean,
         stddev_samp(rating) AS stddev, count(*) >= 10 AS enough
  FROM rated GROUP BY source_id, season
)
SELECT * FROM g WHERE role IN ('P', 'D', 'C')
"""

FEED_ARRIVAL_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, published_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, published_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS deliveries, count(DISTINCT source_id) AS players, count(DISTINCT (season, matchday)) AS matchdays
FROM match_ratings GROUP BY 1, 2
"""

# A missed matchday belongs to the spell that began after as many played ones.
ABSENCE_SPELLS_SQL = f"""
WITH {MATCHDAY_FACT_CTE},
played AS (SELECT source_id, season, matchday FROM fact WHERE status <> 'absent'),
first AS (SELECT source_id, season, min(matchday) AS first FROM played GROUP BY ALL),
days AS (SELECT DISTINCT season, matchday FROM fact),
every AS (SELECT f.source_id, season, d.matchday, p.matchday IS NULL AS missed FROM first f JOIN days d USING (season)
          LEFT JOIN played p ON p.source_id = f.source_id AND p.season = d.season AND p.matchday = d.matchday WHERE d.matchday >= first),
runs AS (SELECT *, count(*) FILTER (WHERE NOT missed) OVER (PARTITION BY source_id, season ORDER BY matchday) AS run FROM every)
SELECT source_id, season, min(matchday) AS from_matchday, max(matchday) AS to_matchday, count(*) AS missed,
       max(matchday) = (SELECT max(matchday) FROM days d WHERE d.season = runs.season) AS is_open
FROM runs WHERE missed GROUP BY source_id, season, run
"""
