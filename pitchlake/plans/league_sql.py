"""Reference SQL (DuckDB dialect) for the league jobs, used to test them."""

from pitchlake.plans.matchday_sql import MATCHDAY_FACT_CTE

# Rows of each line-up's latest submission.
EFFECTIVE_LINEUPS_SQL = """
SELECT league, season, matchday, manager, source_id, role, bench_order, is_captain,
       bench_order IS NULL AS starter, submitted_at
FROM lineups l
WHERE submitted_at = (SELECT max(submitted_at) FROM lineups m
                      WHERE m.league = l.league AND m.season = l.season AND m.matchday = l.matchday AND m.manager = l.manager)
"""

AUDIT_ROSTERS_SQL = """
SELECT league, season, manager,
       count(*) FILTER (WHERE role = 'P') AS n_p, count(*) FILTER (WHERE role = 'D') AS n_d,
       count(*) FILTER (WHERE role = 'C') AS n_c, count(*) FILTER (WHERE role = 'A') AS n_a,
       count(*) AS size, count(*) - count(DISTINCT source_id) AS repeats,
       coalesce(sum(price), 0)::BIGINT AS spend, min(price) AS min_price,
       coalesce(n_p = 3 AND n_d = 8 AND n_c = 8 AND n_a = 6 AND size = 25 AND repeats = 0
                AND spend <= 500 AND min(price) >= 1, false) AS valid
FROM rosters GROUP BY league, season, manager
"""

AUDIT_LINEUPS_SQL = f"""
WITH e AS ({EFFECTIVE_LINEUPS_SQL}),
squad AS (SELECT DISTINCT league, season, manager, source_id FROM rosters)
SELECT league, season, matchday, manager,
       count(*) FILTER (WHERE bench_order IS NULL) AS starters,
       count(*) FILTER (WHERE bench_order IS NOT NULL) AS bench,
       count(*) FILTER (WHERE is_captain) AS captains,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM squad s WHERE s.league = e.league AND s.season = e.season
                                          AND s.manager = e.manager AND s.source_id = e.source_id)) AS outside,
       count(*) - count(DISTINCT source_id) AS repeats,
       (starters = 11 AND bench = 7 AND list_sort(list(bench_order) FILTER (WHERE bench_order IS NOT NULL)) = [1,2,3,4,5,6,7]
        AND captains = 1 AND outside = 0 AND repeats = 0) AS valid
FROM e GROUP BY league, season, matchday, manager
"""

CAPTAIN_POPULARITY_SQL = f"""
WITH e AS ({EFFECTIVE_LINEUPS_SQL}),
n AS (SELECT league, season, matchday, count(DISTINCT manager) AS lineups FROM e GROUP BY ALL),
p AS (SELECT league, season, matchday, source_id, count(DISTINCT manager) AS picks FROM e WHERE is_captain GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY league, season, matchday ORDER BY picks DESC) AS rank FROM p)
SELECT r.league, r.season, r.matchday, source_id, picks, picks / lineups AS share, rank::INTEGER AS rank
FROM r JOIN n USING (league, season, matchday) WHERE rank <= 3
"""

PLAYER_OWNERSHIP_SQL = """
WITH m AS (SELECT league, season, count(DISTINCT manager) AS managers FROM rosters GROUP BY ALL)
SELECT league, season, source_id, count(DISTINCT manager) AS owners, count(DISTINCT manager) / any_value(managers) AS share,
       avg(price) AS mean_price
FROM rosters JOIN m USING (league, season) GROUP BY league, season, source_id
"""

HOME_BONUS_SQL = """
WITH f AS (SELECT DISTINCT ON (league, season, matchday, home) * FROM fixtures)
SELECT league, season, matchday, home AS manager, true AS is_home, CASE WHEN is_neutral THEN 0.0 ELSE 2.0 END AS bonus FROM f
UNION ALL
SELECT league, season, matchday, away, false, 0.0 FROM f
"""

DISTINCT_PLAYERS_EXACT_SQL = """
SELECT league, season, count(DISTINCT source_id) AS players, count(DISTINCT manager) AS managers
FROM lineups GROUP BY league, season
"""

# Final eleven: unrated starters (in source_id order) replaced role for role from the
# rated bench in bench order, at most five changes taken in bench order.
APPLY_SUBSTITUTIONS_SQL = f"""
WITH {MATCHDAY_FACT_CTE},
e AS ({EFFECTIVE_LINEUPS_SQL}),
r AS (SELECT e.*, f.rating FROM e LEFT JOIN fact f USING (source_id, season, matchday)),
starters_out AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, matchday, manager, role ORDER BY source_id) AS k
  FROM r WHERE starter AND rating IS NULL),
bench_in AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, matchday, manager, role ORDER BY bench_order, source_id) AS k
  FROM r WHERE NOT starter AND rating IS NOT NULL),
pairs AS (
  SELECT b.*, row_number() OVER (PARTITION BY b.league, b.season, b.matchday, b.manager ORDER BY b.bench_order, b.source_id) AS change_no
  FROM bench_in b JOIN starters_out s
    ON s.league = b.league AND s.season = b.season AND s.matchday = b.matchday AND s.manager = b.manager
   AND s.role = b.role AND s.k = b.k),
made AS (SELECT * FROM pairs WHERE change_no <= 5),
per_role AS (SELECT league, season, matchday, manager, role, count(*) AS n FROM made GROUP BY ALL)
SELECT league, season, matchday, manager, source_id, role, false AS came_in, rating FROM r WHERE starter AND rating IS NOT NULL
UNION ALL
SELECT league, season, matchday, manager, source_id, role, true, rating FROM made
UNION ALL
SELECT s.league, s.season, s.matchday, s.manager, s.source_id, s.role, false, s.rating
FROM starters_out s LEFT JOIN per_role p USING (league, season, matchday, manager, role)
WHERE s.k > coalesce(p.n, 0)
"""

CAPTAIN_MODIFIER_SQL = f"""
WITH {MATCHDAY_FACT_CTE},
e AS ({EFFECTIVE_LINEUPS_SQL}),
k AS (SELECT league, season, matchday, manager, min(source_id) FILTER (WHERE is_captain) AS captain FROM e GROUP BY ALL)
SELECT k.league, k.season, k.matchday, k.manager, k.captain, f.rating, coalesce(f.rating - 6.0, 0.0) AS modifier
FROM k LEFT JOIN fact f ON f.source_id = k.captain AND f.season = k.season AND f.matchday = k.matchday
"""

DEFENCE_MODIFIER_SQL = f"""
WITH s AS ({APPLY_SUBSTITUTIONS_SQL}),
keys AS (SELECT DISTINCT league, season, matchday, manager FROM ({EFFECTIVE_LINEUPS_SQL})),
d AS (SELECT *, row_number() OVER (PARTITION BY league, season, matchday, manager ORDER BY rating DESC) AS k
      FROM s WHERE role = 'D' AND rating IS NOT NULL),
a AS (SELECT league, season, matchday, manager, count(*) AS defenders, avg(rating) FILTER (WHERE k <= 4) AS top4 FROM d GROUP BY ALL)
SELECT keys.*, coalesce(defenders, 0) AS defenders,
       CASE WHEN defenders >= 4 THEN top4 END AS best4,
       CASE WHEN defenders >= 4 AND top4 > 6.0 THEN 0.5 * ceil((top4 - 6.0) / 0.25) ELSE 0.0 END AS modifier
FROM keys LEFT JOIN a USING (league, season, matchday, manager)
"""

FAIR_PLAY_BONUS_SQL = f"""
WITH {MATCHDAY_FACT_CTE},
s AS ({APPLY_SUBSTITUTIONS_SQL}),
keys AS (SELECT DISTINCT league, season, matchday, manager FROM ({EFFECTIVE_LINEUPS_SQL})),
a AS (SELECT s.league, s.season, s.matchday, s.manager, count(*) AS played,
             count(*) FILTER (WHERE coalesce(f.booked, false) OR coalesce(f.sent_off, false)) AS cards
      FROM s LEFT JOIN fact f USING (source_id, season, matchday) WHERE s.rating IS NOT NULL GROUP BY ALL)
SELECT keys.*, coalesce(played, 0) AS played, coalesce(cards, 0) AS cards,
       CASE WHEN played = 11 AND cards = 0 THEN 1.0 ELSE 0.0 END AS bonus
FROM keys LEFT JOIN a USING (league, season, matchday, manager)
"""

MIDFIELD_MODIFIER_SQL = f"""
WITH s AS ({APPLY_SUBSTITUTIONS_SQL}),
m AS (SELECT league, season, matchday, manager, count(*) AS n, sum(rating) AS total
      FROM s WHERE role = 'C' AND rating IS NOT NULL GROUP BY ALL),
f AS (SELECT DISTINCT ON (league, season, matchday, home) * FROM fixtures),
j AS (SELECT f.league, f.season, f.matchday, f.home, f.away,
             coalesce(h.n, 0) AS hn, coalesce(h.total, 0.0) AS ht, coalesce(a.n, 0) AS an, coalesce(a.total, 0.0) AS away_total
      FROM f LEFT JOIN m h ON h.league = f.league AND h.season = f.season AND h.matchday = f.matchday AND h.manager = f.home
             LEFT JOIN m a ON a.league = f.league AND a.season = f.season AND a.matchday = f.matchday AND a.manager = f.away),
p AS (SELECT *, ht + greatest(an - hn, 0) * 5.0 AS home_sum, away_total + greatest(hn - an, 0) * 5.0 AS away_sum FROM j)
SELECT league, season, matchday, home, away, home_sum, away_sum,
       sign(home_sum - away_sum) * floor(abs(home_sum - away_sum) / 2.0) AS home_mod,
       -sign(home_sum - away_sum) * floor(abs(home_sum - away_sum) / 2.0) AS away_mod
FROM p
"""

BENCH_USAGE_SQL = f"""
WITH s AS ({APPLY_SUBSTITUTIONS_SQL}),
l AS (SELECT league, season, matchday, manager, count(*) FILTER (WHERE came_in) AS subs,
             count(*) FILTER (WHERE NOT came_in AND rating IS NULL) AS unreplaced, count(rating) AS rated
      FROM s GROUP BY ALL)
SELECT league, season, manager, count(*) AS matchdays, sum(subs)::BIGINT AS subs,
       count(*) FILTER (WHERE subs = 5 AND unreplaced > 0) AS capped, count(*) FILTER (WHERE rated < 11) AS short
FROM l GROUP BY ALL
"""
