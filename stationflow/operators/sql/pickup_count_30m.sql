-- Pickups per station in epoch-aligned half-open 30-minute windows.
WITH w AS (
  SELECT station_id, city_id, (floor(epoch_us(ts_iso) / 1800000000)::BIGINT + 1) * 1800000000 AS end_us
  FROM ride_events WHERE kind = 'pickup'
)
SELECT max(city_id) AS city_id, station_id, 'pickup_count' AS feature_name, '30m' AS window_len,
       count(*)::DOUBLE AS value, make_timestamp(end_us) AS as_of,
       CAST(make_timestamp(end_us - 1) AS DATE) AS event_date
FROM w GROUP BY station_id, end_us
