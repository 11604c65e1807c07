SELECT from_department, to_department, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_department) AS share
FROM (
    SELECT department_name AS from_department, lead(department_name) OVER route AS to_department
    FROM production
    WHERE event_timestamp IS NOT NULL
    WINDOW route AS (PARTITION BY session_id ORDER BY event_timestamp, item_id)
    QUALIFY lead(item_id) OVER route IS NOT NULL
)
GROUP BY from_department, to_department
