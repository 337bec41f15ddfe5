-- Occurrences of each word of the words feed split on commas.
SELECT word, count(*) AS n FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END) AS word FROM raw_lines WHERE feed = 'words') GROUP BY word
