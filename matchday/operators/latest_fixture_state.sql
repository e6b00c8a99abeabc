WITH {match_set}
SELECT fixture_id, league_id, season, round_label, kickoff, status_short, home_team_id, home_team_name,
       away_team_id, away_team_name, goals_home, goals_away, halftime_home, halftime_away, fetched_at, n_fetches
FROM state
