SELECT redirection_source, count(*) AS sessions, count(*) FILTER (views = 1) AS bounces,
       avg((views = 1)::INTEGER) AS bounce_rate, avg(views) AS mean_items
FROM (
    SELECT redirection_source, count(*) OVER (PARTITION BY session_id) AS views
    FROM production
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, item_id) = 1
)
GROUP BY redirection_source
