-- Running count per key of the keyed feed in arrival order.
SELECT line_id, f[2] AS key, row_number() OVER (PARTITION BY f[2] ORDER BY received_at, line_id) AS n
FROM (SELECT line_id, received_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM raw_lines WHERE feed = 'keyed') WHERE len(f) >= 2
