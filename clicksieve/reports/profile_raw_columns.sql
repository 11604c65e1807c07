WITH cells AS (
    SELECT 'click' AS dataset, column_name, cell
    FROM click_log UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source))
    UNION ALL
    SELECT 'item', column_name, cell
    FROM item_catalog UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        item_id, item_price, product_type, department_name))
),
commonest AS (
    SELECT dataset, column_name, cell AS top_value, count(*) AS top_count
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY dataset, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC, cell) = 1
),
counts AS (
    SELECT dataset, column_name, count(*) AS total_rows,
           count(*) - count(cell) AS null_values,
           count(*) FILTER (trim(cell, ' ') = '') AS blank_values,
           count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% '))
               AS padded_values,
           count(DISTINCT cell) AS distinct_raw,
           count(DISTINCT upper(trim(cell, ' '))) AS distinct_clean,
           max(length(cell))::INTEGER AS max_length
    FROM cells
    GROUP BY dataset, column_name
)
SELECT * FROM counts LEFT JOIN commonest USING (dataset, column_name)
