-- Comma-split words per session, a session closing after 3 s without the word.
WITH t AS (SELECT (epoch_us(received_at) // 1000) AS t, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END) AS word FROM raw_lines WHERE feed = 'words'),
o AS (SELECT word, t, CASE WHEN t - lag(t) OVER (PARTITION BY word ORDER BY t) <= 3000 THEN 0 ELSE 1 END AS brk FROM t),
s AS (SELECT *, sum(brk) OVER (PARTITION BY word ORDER BY t ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT word, min(t) AS session_start, max(t) + 3000 AS session_end, count(*) AS n FROM s GROUP BY word, sn
