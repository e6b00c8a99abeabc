WITH {match_set},
per AS (
    SELECT league_id, season,
           count(*) FILTER (WHERE match_result = 1) AS home_win,
           count(*) FILTER (WHERE match_result = 0) AS draw,
           count(*) FILTER (WHERE match_result = 2) AS away_win
    FROM m GROUP BY ALL
),
both_levels AS (
    SELECT * FROM per
    UNION ALL
    SELECT league_id, NULL, sum(home_win), sum(draw), sum(away_win) FROM per GROUP BY league_id
)
SELECT league_id, season::INTEGER AS season, 'home_win' AS outcome, home_win::BIGINT AS matches FROM both_levels
UNION ALL SELECT league_id, season::INTEGER, 'draw', draw::BIGINT FROM both_levels
UNION ALL SELECT league_id, season::INTEGER, 'away_win', away_win::BIGINT FROM both_levels
