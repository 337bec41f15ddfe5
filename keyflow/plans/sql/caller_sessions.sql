-- Sessions of each caller's call times split by gaps over 3 s.
WITH o AS (SELECT call_out, call_time,
                  CASE WHEN call_time - lag(call_time) OVER (PARTITION BY call_out ORDER BY call_time) <= 3000
                       THEN 0 ELSE 1 END AS brk
           FROM station_calls),
s AS (SELECT *, sum(brk) OVER (PARTITION BY call_out ORDER BY call_time ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT call_out, min(call_time) AS session_start, max(call_time) + 3000 AS session_end, count(*) AS n
FROM s GROUP BY call_out, sn
