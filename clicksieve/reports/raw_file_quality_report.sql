SELECT file_date, count(*) AS raw_rows,
       count(*) FILTER (NOT good_id) AS bad_ids,
       count(*) FILTER (NOT good_session) AS bad_sessions,
       count(*) FILTER (NOT good_visitor) AS bad_visitors,
       count(*) FILTER (NOT good_item) AS bad_items,
       count(*) FILTER (coalesce(time_text, '') = '') AS missing_times,
       count(*) FILTER (time_text <> '' AND event_timestamp IS NULL) AS unparsed_times,
       count(*) FILTER (good_session AND good_item)
           - count(DISTINCT (session_id, item_id)) FILTER (good_session AND good_item)
           AS surplus_rows
FROM file_clicks
GROUP BY file_date
