WITH reports AS (
    SELECT fixture.id AS fixture_id, fetched_at, make_timestamptz(fixture.timestamp * 1000000) AS kickoff,
           league.round AS round_label, fixture.status.short AS status_short,
           goals.home AS goals_home, goals.away AS goals_away,
           score.halftime.home AS halftime_home, score.halftime.away AS halftime_away
    FROM fixture_feed
    QUALIFY row_number() OVER (PARTITION BY fixture.id, fetched_at ORDER BY fetch_id DESC) = 1
),
told AS (
    SELECT *, concat_ws('|', epoch_us(kickoff), coalesce(round_label, '-'), coalesce(status_short, '-'),
                        coalesce(goals_home::VARCHAR, '-'), coalesce(goals_away::VARCHAR, '-'),
                        coalesce(halftime_home::VARCHAR, '-'), coalesce(halftime_away::VARCHAR, '-')) AS told
    FROM reports
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at) AS n,
           row_number() OVER (PARTITION BY fixture_id, told ORDER BY fetched_at) AS k
    FROM told
),
versions AS (
    SELECT fixture_id, min(fetched_at) AS valid_from, any_value(kickoff) AS kickoff, any_value(round_label) AS round_label,
           any_value(status_short) AS status_short, any_value(goals_home) AS goals_home, any_value(goals_away) AS goals_away,
           any_value(halftime_home) AS halftime_home, any_value(halftime_away) AS halftime_away, count(*) AS reports
    FROM numbered GROUP BY fixture_id, told, n - k
)
SELECT fixture_id, (row_number() OVER w)::INTEGER AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       kickoff, round_label, status_short, goals_home, goals_away, halftime_home, halftime_away, reports
FROM versions
WINDOW w AS (PARTITION BY fixture_id ORDER BY valid_from)
