fetch_counts AS (
    SELECT fixture.id AS fixture_id, count(DISTINCT fetch_id) AS n_fetches
    FROM fixture_feed GROUP BY 1
),
state AS (
    SELECT s.*, c.n_fetches FROM (
        SELECT
            fixture.id AS fixture_id,
            league.id AS league_id,
            league.season AS season,
            league.round AS round_label,
            make_timestamp(fixture.timestamp * 1000000) AS kickoff,
            fixture.timestamp AS fixture_timestamp,
            fixture.status.short AS status_short,
            teams.home.id AS home_team_id,
            teams.home.name AS home_team_name,
            teams.away.id AS away_team_id,
            teams.away.name AS away_team_name,
            teams.home.winner AS home_winner,
            teams.away.winner AS away_winner,
            goals.home AS goals_home,
            goals.away AS goals_away,
            score.halftime.home AS halftime_home,
            score.halftime.away AS halftime_away,
            league.name AS league_name,
            league.country AS league_country,
            fetched_at,
            row_number() OVER (PARTITION BY fixture.id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM fixture_feed
    ) s JOIN fetch_counts c USING (fixture_id)
    WHERE s.rn = 1
),
m AS (
    SELECT
        fixture_id, league_id, season,
        TRY_CAST(regexp_extract(rtrim(round_label), '(\d+)$', 1) AS INTEGER) AS round,
        kickoff,
        home_team_id, nfc_normalize(trim(home_team_name)) AS home_team_name,
        away_team_id, nfc_normalize(trim(away_team_name)) AS away_team_name,
        goals_home, goals_away,
        coalesce(halftime_home, 0) AS ht_home, coalesce(halftime_away, 0) AS ht_away,
        coalesce(halftime_home, 0) + coalesce(halftime_away, 0) AS ht_total,
        goals_home + goals_away AS ft_total,
        CASE WHEN goals_home > goals_away THEN 1 WHEN goals_home < goals_away THEN 2 ELSE 0 END AS match_result,
        coalesce(halftime_home, 0)::VARCHAR || ':' || coalesce(halftime_away, 0)::VARCHAR AS ht_label,
        goals_home::VARCHAR || ':' || goals_away::VARCHAR AS ft_label,
        league_name, league_country
    FROM state
    WHERE contains(round_label, 'Regular Season') AND goals_home IS NOT NULL
),
tm AS (
    SELECT fixture_id, league_id, season, round, kickoff, TRUE AS is_home,
           home_team_id AS team_id, home_team_name AS team_name, away_team_id AS opponent_id,
           away_team_name AS opponent_name, goals_home AS gf, goals_away AS ga
    FROM m
    UNION ALL
    SELECT fixture_id, league_id, season, round, kickoff, FALSE,
           away_team_id, away_team_name, home_team_id, home_team_name, goals_away, goals_home
    FROM m
)
