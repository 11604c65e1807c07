SELECT session_id, item_id, count(*) AS copies,
       count(DISTINCT (id, event_timestamp, device_type, visitor_id, redirection_source))
           AS variants,
       min(event_timestamp) AS first_time, max(event_timestamp) AS last_time
FROM file_clicks
WHERE good_session AND good_item
GROUP BY session_id, item_id
HAVING count(*) > 1
