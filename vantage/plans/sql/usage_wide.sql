-- One row per subscriber-month with any usage record; unused services stay null.
WITH m AS (
  SELECT user_id, CAST(date_trunc('month', call_date) AS DATE) AS month, CAST(ceil(sum(CAST(duration AS DECIMAL(18,6)))) AS BIGINT) AS minutes
  FROM calls GROUP BY ALL),
i AS (
  SELECT user_id, CAST(date_trunc('month', session_date) AS DATE) AS month, sum(mb_used) AS mb
  FROM internet_sessions GROUP BY ALL),
s AS (
  SELECT user_id, CAST(date_trunc('month', message_date) AS DATE) AS month, count(*) AS messages
  FROM text_messages GROUP BY ALL),
k AS (SELECT user_id, month FROM m UNION SELECT user_id, month FROM i UNION SELECT user_id, month FROM s)
SELECT k.user_id, k.month, m.minutes, i.mb, CAST(s.messages AS BIGINT) AS messages
FROM k LEFT JOIN m USING (user_id, month) LEFT JOIN i USING (user_id, month) LEFT JOIN s USING (user_id, month)
