WITH per AS (
    SELECT fetch_id, count(DISTINCT fixture.id) AS found FROM fixture_feed GROUP BY 1
),
fetches AS (
    SELECT TRY_CAST(parameters.league AS INTEGER) AS league_id, TRY_CAST(parameters.season AS INTEGER) AS season, requested_at,
           len(errors) > 0 OR http_status IS DISTINCT FROM 200 AS failed,
           coalesce(paging.current < paging.total, FALSE) OR coalesce(coalesce(found, 0) < results, FALSE) AS partial
    FROM fetch_log LEFT JOIN per USING (fetch_id)
),
fetched AS (
    SELECT league_id, season, max(requested_at) FILTER (NOT failed AND NOT partial) AS last_complete_at,
           count(*) FILTER (NOT failed AND partial) AS partly
    FROM fetches WHERE league_id IS NOT NULL AND season IS NOT NULL GROUP BY ALL
),
catalog AS (
    SELECT league.id AS league_id, unnest(seasons).year AS season
    FROM (SELECT * FROM league_directory
          QUALIFY row_number() OVER (PARTITION BY league.id ORDER BY fetched_at DESC) = 1)
    WHERE league.type = 'League'
),
considered AS (SELECT league_id, season FROM catalog UNION SELECT league_id, season FROM fetched),
due AS (
    SELECT league.id AS league_id, league.season AS season, count(*) AS due_fixtures
    FROM (SELECT * FROM fixture_feed
          QUALIFY row_number() OVER (PARTITION BY fixture.id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
    WHERE fixture.status.short IN ('NS', 'TBD', 'PST', '1H', 'HT', '2H')
      AND fixture.timestamp < (SELECT epoch(max(requested_at)) FROM fetch_log)
    GROUP BY ALL
)
SELECT league_id, season,
       CASE WHEN last_complete_at IS NOT NULL THEN 'outdated' WHEN partly > 0 THEN 'incomplete' ELSE 'missing' END AS reason,
       last_complete_at, coalesce(due_fixtures, 0) AS due_fixtures
FROM considered LEFT JOIN fetched USING (league_id, season) LEFT JOIN due USING (league_id, season)
WHERE last_complete_at IS NULL OR due_fixtures > 0
