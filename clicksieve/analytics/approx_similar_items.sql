WITH audiences AS (
    SELECT session_id, item_id, count(*) OVER (PARTITION BY item_id) AS sessions
    FROM production
    QUALIFY sessions >= 5
)
SELECT a.item_id, b.item_id AS other_item_id,
       count(*) / (a.sessions + b.sessions - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.session_id = b.session_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.sessions, b.sessions
HAVING 5 * count(*) >= a.sessions + b.sessions - count(*)
