-- The ten largest subscriber-day call totals in hours.
SELECT CAST(row_number() OVER (ORDER BY hours DESC, user_id, call_date) AS INTEGER) AS rank, user_id, call_date, hours
FROM (SELECT user_id, call_date, sum(duration) / 60.0 AS hours FROM calls GROUP BY ALL)
QUALIFY rank <= 10
