-- Rows and missing details per shop event name.
SELECT event_name, count(*) AS rows, count(*) - count(details) AS null_details,
       (count(*) - count(details)) / count(*) AS null_share
FROM shop_events GROUP BY 1
