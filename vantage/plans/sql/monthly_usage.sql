-- Usage per meter, subscriber and calendar month.
SELECT 'minutes' AS meter, user_id, CAST(date_trunc('month', call_date) AS DATE) AS month,
       CAST(ceil(sum(CAST(duration AS DECIMAL(18,6)))) AS DOUBLE) AS amount
FROM calls GROUP BY ALL
UNION ALL
SELECT 'mb', user_id, CAST(date_trunc('month', session_date) AS DATE), sum(mb_used)
FROM internet_sessions GROUP BY ALL
UNION ALL
SELECT 'messages', user_id, CAST(date_trunc('month', message_date) AS DATE), CAST(count(*) AS DOUBLE)
FROM text_messages GROUP BY ALL
