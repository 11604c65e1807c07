SELECT * REPLACE (lower(device_type) AS device_type,
                  lower(redirection_source) AS redirection_source)
FROM click_log
