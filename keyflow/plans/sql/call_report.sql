-- Call report for every call with a callee and a duration.
SELECT call_id, call_out, call_in, call_time AS start_ms, call_time + duration * 1000 AS end_ms,
       '主叫号码:' || call_out || ',被叫号码:' || call_in || ',呼叫起始时 间:'
       || strftime(epoch_ms(call_time), '%Y-%m-%d %H:%M:%S') || ',呼叫结束时间:'
       || strftime(epoch_ms(call_time + duration * 1000), '%Y-%m-%d %H:%M:%S') AS message
FROM station_calls WHERE call_in <> 'n' AND duration IS NOT NULL
