-- Usage records failing a check against subscriber data, with the first failing rule.
WITH r AS (
  SELECT 'calls' AS meter, id, user_id, call_date AS record_date, duration AS amount FROM calls
  UNION ALL SELECT 'mb', id, user_id, session_date, mb_used FROM internet_sessions
  UNION ALL SELECT 'messages', id, user_id, message_date, 1.0 FROM text_messages),
b AS (SELECT user_id, min(reg_date) AS reg, max(churn_date) AS churn FROM subscribers GROUP BY user_id),
c AS (
  SELECT r.meter, r.id, r.user_id, r.record_date,
    CASE WHEN b.user_id IS NULL THEN 'unknown_user'
         WHEN r.record_date < b.reg THEN 'before_registration'
         WHEN r.record_date > b.churn THEN 'after_churn'
         WHEN r.amount < 0 THEN 'negative_amount' END AS reason
  FROM r LEFT JOIN b USING (user_id))
SELECT * FROM c WHERE reason IS NOT NULL
