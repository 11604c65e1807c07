SELECT event_date, department_name, count(*) AS views, count(DISTINCT session_id) AS sessions,
       count(DISTINCT item_id) AS viewed_items,
       sum(item_price::DOUBLE) FILTER (isfinite(item_price)) AS viewed_value,
       avg(item_price::DOUBLE) FILTER (isfinite(item_price)) AS mean_price,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
FROM (SELECT *, event_timestamp::DATE AS event_date FROM production)
GROUP BY event_date, department_name
