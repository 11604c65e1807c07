SELECT department_name,
       (row_number() OVER (PARTITION BY department_name ORDER BY count(*) DESC, item_id))::INTEGER
           AS item_rank,
       item_id, count(*) AS views, count(DISTINCT visitor_id) AS visitors
FROM production
GROUP BY department_name, item_id
QUALIFY item_rank <= 10
