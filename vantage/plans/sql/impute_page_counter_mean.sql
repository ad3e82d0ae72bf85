-- Missing page counts filled with the mean of sessions sharing region and device.
WITH m AS (SELECT region, device, avg(page_counter) AS mean FROM app_sessions WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT s.session_id, s.region, s.device, s.page_counter, coalesce(CAST(s.page_counter AS DOUBLE), m.mean) AS page_counter_filled
FROM app_sessions s LEFT JOIN m ON s.region = m.region AND s.device = m.device
