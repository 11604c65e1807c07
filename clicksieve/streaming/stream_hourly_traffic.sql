SELECT date_trunc('hour', event_timestamp) AS hour_start, device_type, count(*) AS click_count
FROM (
    SELECT DISTINCT
           id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source
    FROM topic_clicks
    WHERE good_session AND good_item
      AND event_timestamp BETWEEN msg_time - INTERVAL 24 HOUR AND msg_time
)
GROUP BY ALL
