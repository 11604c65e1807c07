WITH days AS (
    SELECT msg_time::DATE AS arrival_date, count(*) AS messages,
           count(*) FILTER (delay IS NULL) AS untimed, count(*) FILTER (delay < 0) AS early,
           count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (
        SELECT msg_time,
               floor((epoch_us(msg_time) - epoch_us(event_timestamp)) / 1e6)::BIGINT AS delay
        FROM topic_clicks
    )
    GROUP BY arrival_date
)
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_delay,
       delays[(99 * len(delays) + 99) // 100] AS p99_delay
FROM days
