-- Zero-length calls and zero-traffic sessions with their shares of all records.
SELECT 'calls' AS meter, count(*) AS records, count(*) FILTER (WHERE duration = 0) AS zero_records,
       count(*) FILTER (WHERE duration < 0) AS negative_records,
       count(*) FILTER (WHERE duration = 0) / count(*) AS zero_share
FROM calls
UNION ALL
SELECT 'mb', count(*), count(*) FILTER (WHERE mb_used = 0), count(*) FILTER (WHERE mb_used < 0),
       count(*) FILTER (WHERE mb_used = 0) / count(*)
FROM internet_sessions
