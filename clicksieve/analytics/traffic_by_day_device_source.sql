SELECT grouping(event_date, device_type, redirection_source)::INTEGER AS rolled_up,
       event_date, device_type, redirection_source, count(*) AS views,
       count(DISTINCT session_id) AS sessions, count(DISTINCT visitor_id) AS visitors
FROM (SELECT *, event_timestamp::DATE AS event_date FROM production)
GROUP BY CUBE (event_date, device_type, redirection_source)
