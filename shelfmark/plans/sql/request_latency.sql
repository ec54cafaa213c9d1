WITH rows AS (
  SELECT date_trunc('hour', received_at) AS hour_start, 'checkout' AS kind,
         (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS delay_s
  FROM issue_requests
  UNION ALL
  SELECT date_trunc('hour', received_at), 'return',
         (epoch_us(received_at) - epoch_us(requested_at)) / 1e6
  FROM return_requests)
SELECT hour_start, kind, count(*) AS requests, avg(delay_s) AS avg_delay_s,
       max(delay_s) AS max_delay_s, count(*) FILTER (WHERE delay_s > 60) AS delayed_over_minute
FROM rows GROUP BY hour_start, kind
