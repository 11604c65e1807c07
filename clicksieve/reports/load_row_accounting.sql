WITH fates AS (
    SELECT file_date,
           CASE WHEN NOT (good_session AND good_item) THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY session_id, item_id ORDER BY file_date) > 1
                    THEN 'repeat'
                WHEN item_id IN (SELECT item_id FROM file_listings) THEN 'enriched'
                ELSE 'unmatched'
           END AS fate
    FROM file_clicks
)
SELECT file_date, count(*) AS raw_rows,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'repeat') AS repeats,
       count(*) FILTER (fate = 'unmatched') AS unmatched,
       count(*) FILTER (fate = 'enriched') AS enriched
FROM fates
GROUP BY file_date
