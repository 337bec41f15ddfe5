-- One notification per station and time, 5 s after each 'ok' call arrives.
SELECT DISTINCT sid, (epoch_us(received_at) // 1000) + 5000 AS fire_ms FROM station_calls WHERE call_type = 'ok'
