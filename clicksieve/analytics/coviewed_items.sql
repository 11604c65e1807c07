SELECT a.item_id,
       (row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id))::INTEGER
           AS item_rank,
       b.item_id AS other_item_id, count(*) AS shared_sessions
FROM first_clicks a JOIN first_clicks b ON a.session_id = b.session_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id
HAVING count(*) >= 2
QUALIFY item_rank <= 5
