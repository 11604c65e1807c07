WITH listed AS (
    SELECT item_id, min(msg_time) AS listed_at FROM topic_listings WHERE good_item GROUP BY item_id
)
SELECT c.msg_partition, c.msg_offset, c.item_id, l.listed_at,
       CASE WHEN l.listed_at IS NULL THEN 'timed_out'
            WHEN l.listed_at <= c.msg_time THEN 'ready'
            ELSE 'waited'
       END AS status
FROM topic_clicks c
LEFT JOIN listed l ON l.item_id = c.item_id AND l.listed_at <= c.msg_time + INTERVAL 6 HOUR
WHERE c.good_item
