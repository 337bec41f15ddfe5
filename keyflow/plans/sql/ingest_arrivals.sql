-- Arrival records with a 32-bit id and the arrival time in ms.
SELECT line_id, id, f[2] AS name, (epoch_us(received_at) // 1000) AS arrival_ms FROM (
  SELECT line_id, received_at, f, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS INTEGER) AS id
  FROM (SELECT line_id, received_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM raw_lines WHERE feed = 'arrivals'))
WHERE len(f) >= 2 AND id IS NOT NULL
