-- Five-hour pickup and dropoff counts of every station at 2026-03-09 12:00 UTC, as columns.
SELECT station_id,
       max(value) FILTER (WHERE feature_name = 'pickup_count') AS pickup_count,
       max(value) FILTER (WHERE feature_name = 'dropoff_count') AS dropoff_count
FROM station_features
WHERE window_len = '5h' AND feature_name IN ('pickup_count', 'dropoff_count')
  AND epoch_us(as_of) = epoch_us(TIMESTAMPTZ '2026-03-09 12:00:00+00')
GROUP BY station_id
