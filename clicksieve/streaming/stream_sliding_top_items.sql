WITH counts AS (
    SELECT window_start, item_id, count(DISTINCT session_id) AS sessions
    FROM (
        SELECT time_bucket(INTERVAL 15 MINUTE, msg_time) - to_minutes(unnest([0, 15, 30, 45]))
                   AS window_start,
               item_id, session_id
        FROM topic_clicks
        WHERE good_session AND good_item
    )
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY sessions DESC, item_id))::INTEGER
           AS item_rank,
       item_id, sessions
FROM counts
QUALIFY item_rank <= 5
