-- Mean delta of each station's pickups in the 24 hours before 2026-03-10 00:00 UTC.
SELECT max(city_id) AS city_id, station_id, 'avg_delta_pickup' AS feature_name, '24h' AS window_len,
       avg(delta)::DOUBLE AS value, TIMESTAMP '2026-03-10 00:00:00' AS as_of, DATE '2026-03-09' AS event_date
FROM ride_events
WHERE kind = 'pickup'
  AND epoch_us(ts_iso) >= epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00')
  AND epoch_us(ts_iso) < epoch_us(TIMESTAMPTZ '2026-03-10 00:00:00+00')
GROUP BY station_id
