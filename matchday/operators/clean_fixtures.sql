WITH {match_set}
SELECT fixture_id, league_id, season, round, kickoff, home_team_id, home_team_name, away_team_id, away_team_name,
       goals_home, goals_away, ht_home, ht_away, ht_total, ft_total, match_result, ht_label, ft_label
FROM m
