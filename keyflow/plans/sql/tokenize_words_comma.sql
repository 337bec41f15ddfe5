-- Tokens of the words feed split on commas, with 1-based positions.
SELECT line_id, unnest(range(1, len(f) + 1))::INTEGER AS pos, unnest(f) AS token
FROM (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM raw_lines WHERE feed = 'words')
