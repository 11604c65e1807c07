SELECT item_id, price AS item_price, product_type, department_name, file_date,
       price_text IS NOT NULL AND price IS NULL AS cast_failed
FROM (
    SELECT *, item_price AS price_text,
           CASE WHEN regexp_full_match(trim(item_price, ' '),
                                       '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trim(item_price, ' ') AS DECIMAL(12, 2))
           END AS price
    FROM item_catalog
)
