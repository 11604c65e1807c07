SELECT *, rejected * 10 > messages AS alert
FROM (
    SELECT date_trunc('hour', msg_time) AS hour_start, count(*) AS messages,
           count(*) FILTER (field_count IS DISTINCT FROM 7) AS malformed,
           count(*) FILTER (NOT (good_session AND good_item)) AS rejected
    FROM topic_clicks
    GROUP BY hour_start
)
