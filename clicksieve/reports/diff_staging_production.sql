WITH counted AS (
    SELECT * EXCLUDE (is_staged), count(*) FILTER (is_staged) AS staged_copies,
           count(*) FILTER (NOT is_staged) AS prod_copies
    FROM (
        SELECT * EXCLUDE (load_date, bad_id, bad_session, bad_visitor), true AS is_staged
        FROM staging
        UNION ALL
        SELECT *, false FROM production
    )
    GROUP BY ALL
)
SELECT *, CASE WHEN prod_copies = 0 THEN 'staging_only'
               WHEN staged_copies = 0 THEN 'production_only'
               ELSE 'both'
          END AS side
FROM counted
WHERE staged_copies <> prod_copies
