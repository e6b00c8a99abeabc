SELECT fixture_id, fetch_id, fetched_at, goals_home, goals_away, score_halftime_home, score_halftime_away
FROM (
    SELECT fixture.id AS fixture_id, fetch_id, fetched_at, goals.home AS goals_home, goals.away AS goals_away,
           coalesce(score.halftime.home, 0) AS score_halftime_home, coalesce(score.halftime.away, 0) AS score_halftime_away,
           row_number() OVER (PARTITION BY fixture.id ORDER BY fetched_at, fetch_id) AS k
    FROM fixture_feed
    WHERE contains(league.round, 'Regular Season') AND goals.home IS NOT NULL
)
WHERE k = 1
