SELECT item_id, count(*) AS listings,
       count(DISTINCT (item_price, product_type, department_name)) AS variants,
       count(DISTINCT [item_price]) > 1 AS price_differs,
       count(DISTINCT [product_type]) > 1 AS type_differs,
       count(DISTINCT [department_name]) > 1 AS department_differs,
       min(item_price) AS min_price, max(item_price) AS max_price
FROM file_listings
GROUP BY item_id
HAVING variants > 1
