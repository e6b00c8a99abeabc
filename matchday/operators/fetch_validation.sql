WITH per AS (
    SELECT fetch_id, count(*) AS n_rows, count(DISTINCT fixture.id) AS n_distinct FROM fixture_feed GROUP BY 1
),
j AS (
    SELECT coalesce(l.fetch_id, p.fetch_id) AS fetch_id, l.fetch_id IS NOT NULL AS listed, l.results AS declared,
           l.errors, l.http_status, l.paging, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_distinct, 0) AS n_distinct
    FROM fetch_log l FULL OUTER JOIN per p ON l.fetch_id = p.fetch_id
)
SELECT fetch_id,
       CASE WHEN NOT listed THEN 'orphan'
            WHEN len(errors) > 0 OR http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN coalesce(paging.current < paging.total, FALSE) OR coalesce(n_distinct < declared, FALSE) THEN 'truncated'
            WHEN n_rows > n_distinct THEN 'duplicated'
            ELSE 'ok' END AS status,
       declared, n_rows::BIGINT AS rows, n_distinct::BIGINT AS distinct_fixtures
FROM j
