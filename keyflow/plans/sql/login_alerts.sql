-- Each account's 4th and later login records, with the violation message.
SELECT login_id, state, n, '账号：' || state || '违规' AS message FROM (
  SELECT login_id, state, row_number() OVER (PARTITION BY state ORDER BY received_at, login_id) AS n
  FROM login_events) WHERE n > 3
