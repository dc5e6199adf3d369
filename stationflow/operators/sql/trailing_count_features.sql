-- Five-hour trailing pickup and dropoff counts per station at 2026-03-09 12:00 UTC, zeros kept.
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-03-09 12:00:00+00') AS t),
s AS (
  SELECT station_id, max(city_id) AS city_id,
         count(*) FILTER (WHERE kind = 'pickup') AS pickups,
         count(*) FILTER (WHERE kind = 'dropoff') AS dropoffs
  FROM ride_events, p
  WHERE epoch_us(ts_iso) >= p.t - 18000000000 AND epoch_us(ts_iso) < p.t
  GROUP BY station_id
)
SELECT city_id, station_id, f.name AS feature_name, '5h' AS window_len,
       CASE WHEN f.name = 'pickup_count' THEN pickups ELSE dropoffs END::DOUBLE AS value,
       TIMESTAMP '2026-03-09 12:00:00' AS as_of, DATE '2026-03-09' AS event_date
FROM s, (VALUES ('pickup_count'), ('dropoff_count')) f(name)
