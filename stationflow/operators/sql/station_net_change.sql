-- Dropoffs minus pickups per station and hour.
WITH w AS (
  SELECT station_id, kind, floor(epoch_us(ts_iso) / 3600000000)::BIGINT * 3600000000 AS start_us
  FROM ride_events WHERE kind IN ('pickup', 'dropoff')
)
SELECT station_id, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 3600000000) AS window_end,
       count(*) FILTER (WHERE kind = 'pickup')::BIGINT AS pickups,
       count(*) FILTER (WHERE kind = 'dropoff')::BIGINT AS dropoffs,
       (count(*) FILTER (WHERE kind = 'dropoff') - count(*) FILTER (WHERE kind = 'pickup'))::BIGINT AS net_change
FROM w GROUP BY station_id, start_us
