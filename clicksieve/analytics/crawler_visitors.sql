WITH clicks AS (
    SELECT visitor_id, item_id, event_timestamp
    FROM file_clicks
    WHERE good_visitor AND good_item AND event_timestamp IS NOT NULL
),
periods AS (
    SELECT s.visitor_id, count(DISTINCT c.item_id) AS peak_items, s.peak_start
    FROM (SELECT DISTINCT visitor_id, event_timestamp AS peak_start FROM clicks) s
    JOIN clicks c ON c.visitor_id = s.visitor_id AND c.event_timestamp >= s.peak_start
                 AND c.event_timestamp < s.peak_start + INTERVAL 5 MINUTE
    GROUP BY s.visitor_id, s.peak_start
)
SELECT *
FROM periods
WHERE peak_items >= 30
QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY peak_items DESC, peak_start) = 1
