WITH key_counts AS (
    SELECT 'click_log' AS table_name, count(*) AS copies FROM click_log GROUP BY session_id, item_id
    UNION ALL SELECT 'staged_clicks', count(*) FROM staged_clicks GROUP BY session_id, item_id
    UNION ALL SELECT 'prod_clicks', count(*) FROM prod_clicks GROUP BY session_id, item_id
)
SELECT table_name, sum(copies)::BIGINT AS total_rows, count(*) FILTER (copies > 1) AS repeated_keys,
       sum(copies - 1)::BIGINT AS surplus_rows, max(copies) = 1 AS passed
FROM key_counts
GROUP BY table_name
