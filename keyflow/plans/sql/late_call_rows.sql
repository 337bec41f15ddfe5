-- Calls arriving after at least one of their 10 s / 5 s windows closed under a 3 s watermark.
WITH w AS (
  SELECT c.*, max(call_time) OVER (ORDER BY received_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms
  FROM station_calls c),
d AS (SELECT w.*, ((floor(call_time / 5000)::BIGINT * 5000 + 10000 - 1 <= watermark_ms)::INT
                  + (floor(call_time / 5000)::BIGINT * 5000 + 5000 - 1 <= watermark_ms)::INT) AS windows_dropped
      FROM w)
SELECT call_id, sid, call_out, call_in, call_type, call_time, duration, received_at, watermark_ms, windows_dropped
FROM d WHERE windows_dropped > 0
