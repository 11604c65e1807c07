SELECT id, parsed AS event_timestamp, device_type, session_id, visitor_id, item_id,
       redirection_source, time_text IS NOT NULL AND parsed IS NULL AS cast_failed
FROM (
    SELECT *, trim(event_timestamp, ' ') AS time_text,
           CASE WHEN regexp_full_match(time_text, '\d\d/\d\d/\d{4} ([01]?\d|2[0-3]):\d\d')
                 AND time_text NOT LIKE '%/0000 %'
                THEN try_strptime(time_text, '%m/%d/%Y %H:%M')
           END AS parsed
    FROM click_log
)
