WITH {match_set}
SELECT m.fixture_id, s.home_winner AS teams_home_winner, s.away_winner AS teams_away_winner,
       m.goals_home, m.goals_away, m.ht_home AS score_halftime_home, m.ht_away AS score_halftime_away,
       m.ht_total AS halftime_goals_total, m.ft_total AS fulltime_goals_total, m.match_result
FROM m JOIN state s USING (fixture_id)
