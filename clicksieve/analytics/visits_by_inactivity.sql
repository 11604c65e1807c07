WITH clicks AS (
    SELECT visitor_id, event_timestamp AS clicked_at,
           lag(event_timestamp) OVER (PARTITION BY visitor_id ORDER BY event_timestamp) AS before
    FROM (
        SELECT DISTINCT visitor_id, id, event_timestamp
        FROM file_clicks
        WHERE good_visitor AND event_timestamp IS NOT NULL
    )
),
numbered AS (
    SELECT *, count(*) FILTER (clicked_at > before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY visitor_id ORDER BY clicked_at) AS pauses
    FROM clicks
)
SELECT visitor_id, (pauses + 1)::INTEGER AS visit_number, min(clicked_at) AS started_at,
       max(clicked_at) AS ended_at, count(*) AS click_count
FROM numbered
GROUP BY visitor_id, pauses
