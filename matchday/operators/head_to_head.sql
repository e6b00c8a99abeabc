WITH {match_set},
firsts AS (
    SELECT league_id, season, least(home_team_id, away_team_id) AS team_a,
           greatest(home_team_id, away_team_id) AS team_b, home_team_id, away_team_id, match_result,
           row_number() OVER (PARTITION BY league_id, season, home_team_id, away_team_id
                              ORDER BY kickoff, fixture_id) AS k
    FROM m
),
pts AS (
    SELECT league_id, season, team_a, team_b,
           sum(CASE WHEN (match_result = 1 AND home_team_id = team_a) OR (match_result = 2 AND away_team_id = team_a) THEN 3 ELSE 0 END)::INTEGER AS points_a,
           sum(CASE WHEN (match_result = 1 AND home_team_id = team_b) OR (match_result = 2 AND away_team_id = team_b) THEN 3 ELSE 0 END)::INTEGER AS points_b,
           count(*)::INTEGER AS meetings
    FROM firsts WHERE k = 1 GROUP BY ALL
)
SELECT league_id, season, team_a, team_b, points_a, points_b, meetings,
       CASE WHEN points_a > points_b THEN team_a WHEN points_b > points_a THEN team_b END AS winner_id
FROM pts
