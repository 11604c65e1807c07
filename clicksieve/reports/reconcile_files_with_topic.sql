SELECT event_date, count(*) FILTER (messages = 0) AS file_only,
       count(*) FILTER (file_rows = 0) AS topic_only,
       count(*) FILTER (messages > 0 AND file_rows > 0) AS in_both
FROM (
    SELECT min(event_timestamp)::DATE AS event_date, count(file_date) AS file_rows,
           count(msg_offset) AS messages
    FROM all_clicks
    WHERE good_id
    GROUP BY id
)
GROUP BY event_date
