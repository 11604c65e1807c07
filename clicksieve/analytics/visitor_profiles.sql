WITH favourites AS (
    SELECT visitor_id, department_name AS top_department
    FROM production
    WHERE department_name IS NOT NULL
    GROUP BY visitor_id, department_name
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY count(*) DESC, department_name) = 1
)
SELECT visitor_id, count(*) AS views, count(DISTINCT session_id) AS sessions,
       count(DISTINCT item_id) AS viewed_items,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen, top_department,
       median(item_price::DOUBLE) FILTER (isfinite(item_price)) AS median_price
FROM production LEFT JOIN favourites USING (visitor_id)
GROUP BY visitor_id, top_department
