WITH calls AS (SELECT DISTINCT call_id, call_out, sid, call_time FROM station_calls),
steps AS (SELECT call_out, sid AS to_sid, lag(sid) OVER w AS from_sid, call_time - lag(call_time) OVER w AS gap FROM calls WINDOW w AS (PARTITION BY call_out ORDER BY call_time, call_id))
SELECT from_sid, to_sid, count(*) AS n_moves, count(DISTINCT call_out) AS n_callers, quantile_disc(gap, 0.5) AS median_gap_ms
FROM steps WHERE from_sid <> to_sid GROUP BY from_sid, to_sid
