WITH {match_set}
SELECT fixture_id, make_timestamp(fixture_timestamp * 1000000) AS fixture_date, fixture_timestamp,
       league_id, league_name, league_country, season AS league_season,
       TRY_CAST(regexp_extract(rtrim(round_label), '(\d+)$', 1) AS INTEGER) AS league_round,
       home_team_id AS teams_home_id, nfc_normalize(trim(home_team_name)) AS teams_home_name,
       away_team_id AS teams_away_id, nfc_normalize(trim(away_team_name)) AS teams_away_name
FROM state
WHERE contains(round_label, 'Regular Season')
