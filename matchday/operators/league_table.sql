WITH {match_set},
agg AS (
    SELECT league_id, season, team_id,
           count(*)::INTEGER AS mp,
           sum(CASE WHEN gf > ga THEN 1 ELSE 0 END)::INTEGER AS w,
           sum(CASE WHEN gf = ga THEN 1 ELSE 0 END)::INTEGER AS d,
           sum(CASE WHEN gf < ga THEN 1 ELSE 0 END)::INTEGER AS l,
           sum(gf)::INTEGER AS gf, sum(ga)::INTEGER AS ga,
           arg_max(team_name, kickoff::VARCHAR || lpad(fixture_id::VARCHAR, 20, '0')) AS team_name
    FROM tm GROUP BY ALL
),
ranked AS (
    SELECT *, gf - ga AS gd, 3 * w + d AS pts,
           row_number() OVER o AS i, lag(team_id) OVER o AS prev_team, lag(3 * w + d) OVER o AS prev_pts
    FROM agg
    WINDOW o AS (PARTITION BY league_id, season ORDER BY 3 * w + d DESC, gf - ga DESC, team_name, team_id)
),
level AS (SELECT league_id, season, team_id, prev_team FROM ranked WHERE pts = prev_pts),
meetings AS (
    SELECT v.league_id, v.season, v.team_id, x.home_team_id, x.away_team_id, x.match_result,
           row_number() OVER (PARTITION BY v.league_id, v.season, v.team_id, x.home_team_id
                              ORDER BY x.kickoff, x.fixture_id) AS k
    FROM level v JOIN m x
      ON x.league_id = v.league_id AND x.season = v.season
     AND ((x.home_team_id = v.team_id AND x.away_team_id = v.prev_team)
       OR (x.home_team_id = v.prev_team AND x.away_team_id = v.team_id))
),
beats AS (
    SELECT league_id, season, team_id
    FROM meetings WHERE k = 1
    GROUP BY league_id, season, team_id
    HAVING sum(CASE WHEN (match_result = 1 AND home_team_id = team_id) OR (match_result = 2 AND away_team_id = team_id) THEN 3 ELSE 0 END)
         > sum(CASE WHEN (match_result = 1 AND home_team_id <> team_id) OR (match_result = 2 AND away_team_id <> team_id) THEN 3 ELSE 0 END)
)
SELECT r.league_id, r.season, r.team_id,
       row_number() OVER (PARTITION BY r.league_id, r.season
                          ORDER BY CASE WHEN b.team_id IS NOT NULL THEN 2 * r.i - 3 ELSE 2 * r.i END)::INTEGER AS team_position,
       r.mp, r.w, r.d, r.l, r.gf, r.ga, r.gd::INTEGER AS gd, r.pts::INTEGER AS pts
FROM ranked r LEFT JOIN beats b USING (league_id, season, team_id)
