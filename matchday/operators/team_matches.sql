WITH {match_set}
SELECT fixture_id, league_id, season, round, kickoff, is_home, team_id, team_name, opponent_id, opponent_name,
       gf AS goals_for, ga AS goals_against,
       CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS result,
       CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points
FROM tm
