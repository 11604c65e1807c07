SELECT id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source
FROM file_clicks
QUALIFY row_number() OVER (
    PARTITION BY session_id, item_id
    ORDER BY event_timestamp DESC NULLS LAST, id, device_type, visitor_id, redirection_source
) = 1
