-- Calls and seconds made and received, and different contacts, per phone number.
WITH calls AS (SELECT DISTINCT * FROM station_calls),
sides AS (
    SELECT call_out AS number, nullif(call_in, 'n') AS other, 1 AS made, greatest(coalesce(duration, 0), 0) AS seconds FROM calls
    UNION ALL
    SELECT call_in, call_out, 0, greatest(coalesce(duration, 0), 0) FROM calls WHERE call_in <> 'n')
SELECT number, sum(made)::BIGINT AS calls_made, sum(1 - made)::BIGINT AS calls_received,
       sum(made * seconds)::BIGINT AS seconds_made, sum((1 - made) * seconds)::BIGINT AS seconds_received,
       count(DISTINCT other) AS contacts
FROM sides GROUP BY number
