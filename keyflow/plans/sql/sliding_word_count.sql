-- Space-split words per 5 s window sliding every 3 s of arrival time.
WITH t AS (SELECT (epoch_us(received_at) // 1000) AS t, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM raw_lines WHERE feed = 'words'),
w AS (SELECT word, t, (floor(t / 3000)::BIGINT - i) * 3000 AS s FROM t, range(2) r(i))
SELECT word, s AS window_start, s + 5000 AS window_end, count(*) AS n FROM w WHERE t < s + 5000 GROUP BY word, s
