-- Pickups per station per 30-minute window and dropoffs per station per hour.
WITH e AS (
  SELECT station_id, city_id, kind,
         CASE WHEN kind = 'pickup' THEN 1800000000 ELSE 3600000000 END AS step,
         epoch_us(ts_iso) AS us
  FROM ride_events WHERE kind IN ('pickup', 'dropoff')
), w AS (
  SELECT station_id, city_id, kind, (floor(us / step)::BIGINT + 1) * step AS end_us FROM e
)
SELECT max(city_id) AS city_id, station_id,
       CASE WHEN kind = 'pickup' THEN 'pickup_count' ELSE 'dropoff_count' END AS feature_name,
       CASE WHEN kind = 'pickup' THEN '30m' ELSE '60m' END AS window_len,
       count(*)::DOUBLE AS value,
       make_timestamp(end_us) AS as_of,
       CAST(make_timestamp(end_us - 1) AS DATE) AS event_date
FROM w GROUP BY station_id, kind, end_us
