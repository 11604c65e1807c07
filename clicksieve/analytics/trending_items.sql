WITH daily AS (
    SELECT event_timestamp::DATE AS event_date, item_id, count(*) AS views
    FROM production
    WHERE event_timestamp IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT d.*, coalesce(y.views, 0) AS previous_views
    FROM daily d LEFT JOIN daily y ON y.item_id = d.item_id AND y.event_date = d.event_date - 1
)
SELECT event_date,
       (row_number() OVER (
           PARTITION BY event_date ORDER BY views - previous_views DESC, item_id
       ))::INTEGER AS item_rank,
       item_id, views, previous_views
FROM compared
WHERE views > previous_views
QUALIFY item_rank <= 10
