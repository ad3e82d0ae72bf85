WITH records AS (
    SELECT user_id, call_date AS day, 'minutes' AS meter, duration::DECIMAL(18, 6) AS amount FROM calls
    UNION ALL SELECT user_id, session_date, 'mb', mb_used::DECIMAL(18, 6) FROM internet_sessions
    UNION ALL SELECT user_id, message_date, 'messages', 1 FROM text_messages
), days AS (
    SELECT user_id, meter, day, date_trunc('month', day)::DATE AS month, sum(amount) AS amount FROM records GROUP BY 1, 2, 3
), running AS (
    SELECT *, sum(amount) OVER (PARTITION BY user_id, meter, month ORDER BY day) AS total FROM days
), plans AS (
    SELECT user_id, min(tariff) AS tariff FROM subscribers GROUP BY 1 HAVING count(DISTINCT tariff) = 1
), limits AS (
    SELECT tariff_name AS tariff, 'minutes' AS meter, minutes_included AS allowance FROM tariffs
    UNION ALL SELECT tariff_name, 'mb', mb_per_month_included FROM tariffs
    UNION ALL SELECT tariff_name, 'messages', messages_included FROM tariffs
)
SELECT user_id, month, meter, allowance, min(day) AS crossed_on
FROM running JOIN plans USING (user_id) JOIN limits USING (tariff, meter) WHERE total > allowance GROUP BY ALL
