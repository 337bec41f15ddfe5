WITH calls AS (SELECT DISTINCT call_id, call_out, sid, call_time, call_time + duration * 1000 AS e FROM station_calls WHERE duration > 0)
SELECT a.call_id, a.call_out, a.sid, a.call_time, count(*) AS n_clashes
FROM calls a JOIN calls b ON a.call_out = b.call_out AND a.sid <> b.sid AND a.call_time < b.e AND b.call_time < a.e GROUP BY ALL
