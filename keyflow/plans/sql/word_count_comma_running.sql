-- For every comma-split token in arrival order, the word's count so far.
WITH t AS (SELECT line_id, received_at, unnest(range(1, len(f) + 1))::INTEGER AS pos, unnest(f) AS word
           FROM (SELECT line_id, received_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM raw_lines WHERE feed = 'words'))
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY received_at, line_id, pos) AS n FROM t
