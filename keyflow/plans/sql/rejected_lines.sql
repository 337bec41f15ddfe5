-- Structured feed lines that their feed's parse rule rejects, with the first failed check.
WITH l AS (SELECT line_id, feed, line,
                  CASE WHEN feed IN ('calls', 'people', 'arrivals', 'keyed') THEN CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END ELSE CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END END AS f
           FROM raw_lines WHERE feed IN ('calls', 'calls_csv', 'people', 'birthdays', 'logins', 'arrivals', 'keyed')),
r AS (SELECT line_id, feed, line,
        CASE
          WHEN feed IN ('calls', 'calls_csv') THEN
            CASE WHEN len(f) < 6 THEN 'fewer than 6 fields'
                 WHEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) IS NULL THEN 'field 5 is not a 64-bit integer'
                 WHEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) IS NULL THEN 'field 6 is not a 64-bit integer' END
          WHEN feed = 'people' THEN
            CASE WHEN len(f) < 3 THEN 'fewer than 3 fields'
                 WHEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) IS NULL THEN 'field 1 is not a 64-bit integer' END
          WHEN feed = 'birthdays' THEN
            CASE WHEN len(f) < 4 THEN 'fewer than 4 fields'
                 WHEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) IS NULL THEN 'field 1 is not a 64-bit integer'
                 WHEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) IS NULL THEN 'field 4 is not a 64-bit integer'
                 WHEN NOT TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                   THEN 'field 4 is not an instant in years 0001-9999' END
          WHEN feed = 'logins' THEN
            CASE WHEN len(f) < 3 THEN 'fewer than 3 fields'
                 WHEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS INTEGER) IS NULL THEN 'field 1 is not a 32-bit integer' END
          WHEN feed = 'arrivals' THEN
            CASE WHEN len(f) < 2 THEN 'fewer than 2 fields'
                 WHEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS INTEGER) IS NULL THEN 'field 1 is not a 32-bit integer' END
          WHEN feed = 'keyed' THEN
            CASE WHEN len(f) < 2 THEN 'fewer than 2 fields' END
        END AS reason
      FROM l)
SELECT line_id, feed, line, reason FROM r WHERE reason IS NOT NULL
