-- For every event after a name's first, ms since the name's previous event.
SELECT event_id, name, t - tp AS elapsed_ms,
       '前：' || strftime(epoch_ms(tp), '%Y-%m-%d %H:%M:%S') AS before,
       '后：' || strftime(epoch_ms(t), '%Y-%m-%d %H:%M:%S') AS after
FROM (SELECT event_id, name, (epoch_us(received_at) // 1000) AS t,
             lag((epoch_us(received_at) // 1000)) OVER (PARTITION BY name ORDER BY received_at, event_id) AS tp
      FROM person_events)
WHERE tp IS NOT NULL
