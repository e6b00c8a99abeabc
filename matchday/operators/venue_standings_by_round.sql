WITH {match_set},
rounds AS (SELECT DISTINCT league_id, season, round FROM m WHERE round >= 1),
last_round AS (
    SELECT league_id, season, max(round) AS last_round
    FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY round) AS rn FROM rounds)
    WHERE round = rn GROUP BY ALL
),
snaps AS (
    SELECT r.league_id, r.season, r.round AS snap
    FROM rounds r JOIN last_round l USING (league_id, season) WHERE r.round <= l.last_round
),
agg AS (
    SELECT CASE WHEN t.is_home THEN 'home' ELSE 'away' END AS venue,
           s.league_id, s.season, s.snap AS round, t.team_id,
           count(*)::INTEGER AS mp,
           sum(CASE WHEN t.gf > t.ga THEN 1 ELSE 0 END)::INTEGER AS w,
           sum(CASE WHEN t.gf = t.ga THEN 1 ELSE 0 END)::INTEGER AS d,
           sum(CASE WHEN t.gf < t.ga THEN 1 ELSE 0 END)::INTEGER AS l,
           sum(t.gf)::INTEGER AS gf, sum(t.ga)::INTEGER AS ga,
           arg_max(t.team_name, t.kickoff::VARCHAR || lpad(t.fixture_id::VARCHAR, 20, '0')) AS team_name
    FROM snaps s JOIN tm t ON t.league_id = s.league_id AND t.season = s.season AND t.round <= s.snap
    GROUP BY ALL
)
SELECT venue, league_id, season, round, team_id,
       row_number() OVER (PARTITION BY league_id, season, round, venue
                          ORDER BY 3 * w + d DESC, gf - ga DESC, team_name, team_id)::INTEGER AS team_position,
       mp, w, d, l, gf, ga, (gf - ga)::INTEGER AS gd, (3 * w + d)::INTEGER AS pts
FROM agg
