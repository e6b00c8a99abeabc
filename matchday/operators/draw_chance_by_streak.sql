WITH {match_set},
seq AS (
    SELECT league_id, season, team_id, gf = ga AS is_draw,
           row_number() OVER (PARTITION BY league_id, season, team_id ORDER BY kickoff, fixture_id) AS n
    FROM tm
),
runs AS (
    SELECT a.league_id, a.is_draw,
           a.n - 1 - coalesce(max(b.n) FILTER (b.is_draw), 0) AS no_draw_streak,
           a.n - 1 - coalesce(max(b.n) FILTER (NOT b.is_draw), 0) AS draw_streak
    FROM seq a LEFT JOIN seq b
      ON b.league_id = a.league_id AND b.season = a.season AND b.team_id = a.team_id AND b.n < a.n
    GROUP BY a.league_id, a.season, a.team_id, a.n, a.is_draw
),
leagues AS (SELECT league_id, count(*) AS all_sides, count(*) FILTER (is_draw) AS all_draws FROM seq GROUP BY 1)
SELECT league_id, no_draw_streak::INTEGER AS no_draw_streak, draw_streak::INTEGER AS draw_streak,
       count(*) AS matches, count(*) FILTER (is_draw) AS draws,
       round_even(count(*) FILTER (is_draw) / count(*) * 100, 2) AS draw_pct,
       round_even(any_value(all_draws) / any_value(all_sides) * 100, 2) AS league_draw_pct
FROM runs JOIN leagues USING (league_id)
GROUP BY ALL
