-- Violation alerts for each account's 4th and later valid login line.
WITH v AS (SELECT line_id, received_at, f[2] AS state FROM (
  SELECT line_id, received_at, f, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS INTEGER) AS id
  FROM (SELECT line_id, received_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM raw_lines WHERE feed = 'logins'))
  WHERE len(f) >= 3 AND id IS NOT NULL)
SELECT line_id, state, n, '账号：' || state || '违规' AS message FROM (
  SELECT line_id, state, row_number() OVER (PARTITION BY state ORDER BY received_at, line_id) AS n FROM v)
WHERE n > 3
