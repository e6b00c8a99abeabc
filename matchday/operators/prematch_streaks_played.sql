WITH {match_set},
seq AS (
    SELECT league_id, season, fixture_id, team_id, is_home, gf = ga AS is_draw,
           row_number() OVER (PARTITION BY league_id, season, team_id ORDER BY kickoff, fixture_id) AS n
    FROM tm
)
SELECT a.league_id, a.season, a.fixture_id, a.team_id, a.is_home,
       (a.n - 1 - coalesce((SELECT max(b.n) FROM seq b WHERE b.league_id = a.league_id AND b.season = a.season
                             AND b.team_id = a.team_id AND b.n < a.n AND b.is_draw), 0))::INTEGER AS no_draw_streak,
       (a.n - 1 - coalesce((SELECT max(b.n) FROM seq b WHERE b.league_id = a.league_id AND b.season = a.season
                             AND b.team_id = a.team_id AND b.n < a.n AND NOT b.is_draw), 0))::INTEGER AS draw_streak
FROM seq a
