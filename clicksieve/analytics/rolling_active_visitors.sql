WITH active AS (
    SELECT DISTINCT visitor_id, event_timestamp::DATE AS active_on
    FROM file_clicks
    WHERE good_visitor AND event_timestamp IS NOT NULL
)
SELECT event_date, count(DISTINCT visitor_id) FILTER (active_on = event_date) AS visitors_1d,
       count(DISTINCT visitor_id) FILTER (active_on > event_date - 7) AS visitors_7d,
       count(DISTINCT visitor_id) AS visitors_28d
FROM (SELECT DISTINCT active_on AS event_date FROM active)
JOIN active ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date
