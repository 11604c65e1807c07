WITH listed AS (SELECT item_id, min(file_date) AS first_listed FROM file_listings GROUP BY item_id),
clicked AS (
    SELECT item_id, count(DISTINCT session_id) AS sessions, min(file_date) AS first_clicked
    FROM file_clicks
    WHERE good_session AND good_item
    GROUP BY item_id
)
SELECT item_id,
       CASE WHEN clicked.item_id IS NULL THEN 'listed_only'
            WHEN listed.item_id IS NULL THEN 'clicked_only'
            ELSE 'both'
       END AS status,
       coalesce(sessions, 0) AS sessions, first_listed, first_clicked
FROM listed FULL JOIN clicked USING (item_id)
