-- The second space-delimited field of each keyed line with at least two fields.
SELECT line_id, f[2] AS key FROM (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM raw_lines WHERE feed = 'keyed') WHERE len(f) >= 2
