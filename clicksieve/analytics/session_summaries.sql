SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS click_count, count(DISTINCT item_id) AS item_count,
       list(item_id ORDER BY event_timestamp, click_number NULLS LAST, item_id)[1] AS entry_item,
       list(item_id ORDER BY event_timestamp, click_number NULLS LAST, item_id)[-1] AS exit_item
FROM (
    SELECT DISTINCT session_id, id, item_id, event_timestamp, click_number
    FROM file_clicks
    WHERE good_session AND good_item AND event_timestamp IS NOT NULL
)
GROUP BY session_id
