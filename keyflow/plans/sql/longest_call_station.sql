-- The longest call of each station; ties go to the latest arrival.
SELECT sid, call_id, call_out, call_in, call_type, call_time, duration
FROM station_calls WHERE duration IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sid ORDER BY duration DESC, received_at DESC, call_id DESC) = 1
