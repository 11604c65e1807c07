SELECT id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source
FROM click_messages
