-- Lines per key of the keyed feed.
SELECT f[2] AS key, count(*) AS n FROM (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM raw_lines WHERE feed = 'keyed') WHERE len(f) >= 2 GROUP BY 1
