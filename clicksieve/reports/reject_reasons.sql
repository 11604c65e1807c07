SELECT dataset, file_date, key_column,
       CASE WHEN key_text IS NULL THEN 'missing'
            WHEN key_text = '' THEN 'blank'
            WHEN key_text = 'NULL' THEN 'null_word'
            ELSE 'inside_id'
       END AS reason,
       count(*) AS rejected, min(key_text) AS example
FROM (
    SELECT 'click' AS dataset, file_date, 'session_id' AS key_column, session_id AS key_text
    FROM file_clicks
    WHERE NOT good_session
    UNION ALL
    SELECT 'click', file_date, 'item_id', item_id FROM file_clicks WHERE NOT good_item
    UNION ALL
    SELECT 'item', file_date, 'item_id', item_id
    FROM all_listings
    WHERE file_date IS NOT NULL AND NOT good_item
)
GROUP BY ALL
