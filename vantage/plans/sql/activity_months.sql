-- Subscriber-months with positive usage of any service.
SELECT user_id, CAST(date_trunc('month', call_date) AS DATE) AS month FROM calls GROUP BY ALL HAVING ceil(sum(CAST(duration AS DECIMAL(18,6)))) > 0
UNION
SELECT user_id, CAST(date_trunc('month', session_date) AS DATE) FROM internet_sessions GROUP BY ALL HAVING sum(mb_used) > 0
UNION
SELECT user_id, CAST(date_trunc('month', message_date) AS DATE) FROM text_messages GROUP BY ALL
