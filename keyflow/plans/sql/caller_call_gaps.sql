-- Milliseconds between each call's start and the same caller's previous call start.
SELECT call_id, call_out, call_time, gap_ms FROM (
  SELECT call_id, call_out, call_time,
         call_time - lag(call_time) OVER (PARTITION BY call_out ORDER BY call_time, received_at, call_id) AS gap_ms
  FROM station_calls) WHERE gap_ms IS NOT NULL
