-- Space-split words per 5 s tumbling window of arrival time.
WITH t AS (SELECT (epoch_us(received_at) // 1000) AS t, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM raw_lines WHERE feed = 'words')
SELECT word, floor(t / 5000)::BIGINT * 5000 AS window_start, floor(t / 5000)::BIGINT * 5000 + 5000 AS window_end,
       count(*) AS n
FROM t GROUP BY ALL
