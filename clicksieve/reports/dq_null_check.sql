WITH ids AS (
    SELECT 'click_log' AS table_name, id, session_id, visitor_id FROM click_log
    UNION ALL SELECT 'staged_clicks', id, session_id, visitor_id FROM staged_clicks
    UNION ALL SELECT 'prod_clicks', id, session_id, visitor_id FROM prod_clicks
),
is_bad AS (
    SELECT table_name, coalesce(regexp_matches(id, '^$|NULL|null'), true) AS id,
           coalesce(regexp_matches(session_id, '^$|NULL|null'), true) AS session_id,
           coalesce(regexp_matches(visitor_id, '^$|NULL|null'), true) AS visitor_id
    FROM ids
)
SELECT table_name, count(*) AS total_rows, count(*) FILTER (id) AS bad_id,
       count(*) FILTER (session_id) AS bad_session_id,
       count(*) FILTER (visitor_id) AS bad_visitor_id,
       count(*) FILTER (id OR session_id OR visitor_id) AS bad_rows,
       NOT bool_or(id OR session_id OR visitor_id) AS passed
FROM is_bad
GROUP BY table_name
