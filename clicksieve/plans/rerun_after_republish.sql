SELECT run::INTEGER AS run_number,
       run * (SELECT count(*) FROM click_log) AS click_messages,
       run * (SELECT count(*) FROM item_catalog) AS item_messages,
       run * (SELECT count(*) FROM file_clicks WHERE NOT (good_session AND good_item))
           AS click_rejects,
       run * ((SELECT count(*) FROM item_catalog) - (SELECT count(*) FROM file_listings))
           AS item_rejects,
       (SELECT count(*) FROM first_clicks JOIN first_listings USING (item_id)) AS staged_rows
FROM (VALUES (1), (2)) runs(run)
