SELECT * EXCLUDE (file_date),
       concat_ws(',', id, event_timestamp, device_type, session_id, visitor_id, item_id,
                 redirection_source) AS value
FROM click_log
