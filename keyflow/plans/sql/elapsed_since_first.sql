-- For every event after a name's first, ms since the name's first event.
SELECT event_id, name, t - t0 AS elapsed_ms,
       '前：' || strftime(epoch_ms(t0), '%Y-%m-%d %H:%M:%S') AS before,
       '后：' || strftime(epoch_ms(t), '%Y-%m-%d %H:%M:%S') AS after
FROM (SELECT event_id, name, (epoch_us(received_at) // 1000) AS t,
             first_value((epoch_us(received_at) // 1000)) OVER w AS t0, row_number() OVER w AS rn
      FROM person_events WINDOW w AS (PARTITION BY name ORDER BY received_at, event_id))
WHERE rn > 1
