-- Five-hour trailing counts at every 30-minute tick: each event feeds the ten ticks after its slot.
WITH e AS (
  SELECT station_id, city_id, kind, floor(epoch_us(ts_iso) / 1800000000)::BIGINT AS slot FROM ride_events
), t AS (
  SELECT station_id, city_id, kind, slot + k AS tick FROM e, range(1, 11) r(k)
), s AS (
  SELECT station_id, tick, max(city_id) AS city_id,
         count(*) FILTER (WHERE kind = 'pickup') AS pickups,
         count(*) FILTER (WHERE kind = 'dropoff') AS dropoffs
  FROM t GROUP BY station_id, tick
)
SELECT city_id, station_id, f.name AS feature_name, '5h' AS window_len,
       CASE WHEN f.name = 'pickup_count' THEN pickups ELSE dropoffs END::DOUBLE AS value,
       make_timestamp(tick * 1800000000) AS as_of,
       CAST(make_timestamp(tick * 1800000000 - 1) AS DATE) AS event_date
FROM s, (VALUES ('pickup_count'), ('dropoff_count')) f(name)
