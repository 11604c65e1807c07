SELECT *, total_rows > 0 AS passed
FROM (
    SELECT 'click_log' AS table_name, count(*) AS total_rows FROM click_log
    UNION ALL SELECT 'item_catalog', count(*) FROM item_catalog
    UNION ALL SELECT 'click_topic', count(*) FROM click_topic
    UNION ALL SELECT 'item_topic', count(*) FROM item_topic
    UNION ALL SELECT 'prod_clicks', count(*) FROM prod_clicks
    UNION ALL SELECT 'staged_clicks', count(*) FROM staged_clicks
)
