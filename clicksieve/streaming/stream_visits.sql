WITH clicks AS (
    SELECT visitor_id, item_id, event_timestamp AS clicked_at,
           lag(event_timestamp) OVER (PARTITION BY visitor_id ORDER BY event_timestamp) AS before
    FROM topic_clicks
    WHERE good_visitor AND good_item
      AND event_timestamp BETWEEN msg_time - INTERVAL 24 HOUR AND msg_time
),
numbered AS (
    SELECT *, count(*) FILTER (clicked_at > before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY visitor_id ORDER BY clicked_at) AS pauses
    FROM clicks
)
SELECT visitor_id, min(clicked_at) AS started_at, max(clicked_at) AS ended_at,
       count(DISTINCT item_id) AS item_count
FROM numbered
GROUP BY visitor_id, pauses
