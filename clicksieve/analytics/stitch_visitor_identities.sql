WITH RECURSIVE seen AS (
    SELECT DISTINCT session_id, visitor_id FROM file_clicks WHERE good_session AND good_visitor
),
links AS (
    SELECT DISTINCT a.visitor_id AS one, b.visitor_id AS other
    FROM seen a JOIN seen b USING (session_id)
),
reachable(visitor_id, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT r.visitor_id, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT visitor_id, min(other) AS person_id, count(*) AS person_size
FROM reachable
GROUP BY visitor_id
