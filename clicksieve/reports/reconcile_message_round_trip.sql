WITH sent AS (
    SELECT 'click' AS dataset,
           ['id', 'event_timestamp', 'device_type', 'session_id', 'visitor_id', 'item_id',
            'redirection_source'] AS column_names,
           [id, event_timestamp, device_type, session_id, visitor_id, item_id,
            redirection_source] AS fields
    FROM click_log
    UNION ALL
    SELECT 'item', ['item_id', 'item_price', 'product_type', 'department_name'],
           [item_id, item_price, product_type, department_name]
    FROM item_catalog
),
cells AS (
    SELECT dataset, unnest(column_names) AS column_name, unnest(fields) AS before,
           unnest(string_split(coalesce(array_to_string(fields, ','), ''), ',')[:len(fields)])
               AS after
    FROM sent
)
SELECT dataset, column_name, count(*) AS source_rows, count(*) AS sink_rows,
       count(before) AS source_filled, count(after) AS sink_filled,
       count(*) FILTER (before IS DISTINCT FROM after) AS changed
FROM cells
GROUP BY dataset, column_name
