-- Stored five-hour trailing features per station and time, with the next hour's net change as label.
WITH f AS (
  SELECT station_id, make_timestamp(epoch_us(as_of)) AS as_of, epoch_us(as_of) AS us,
         max(value) FILTER (WHERE feature_name = 'pickup_count') AS pickup_count_5h,
         max(value) FILTER (WHERE feature_name = 'dropoff_count') AS dropoff_count_5h
  FROM station_features
  WHERE window_len = '5h' AND feature_name IN ('pickup_count', 'dropoff_count')
  GROUP BY station_id, as_of
), newest AS (SELECT max(epoch_us(ts_iso)) AS m FROM ride_events),
kept AS (SELECT f.* FROM f, newest WHERE f.us + 3600000000 <= newest.m)
SELECT k.station_id, k.as_of, k.pickup_count_5h, k.dropoff_count_5h,
       coalesce(sum(CASE e.kind WHEN 'dropoff' THEN 1 WHEN 'pickup' THEN -1 ELSE 0 END), 0)::BIGINT AS label
FROM kept k LEFT JOIN ride_events e
  ON e.station_id = k.station_id AND epoch_us(e.ts_iso) >= k.us AND epoch_us(e.ts_iso) < k.us + 3600000000
GROUP BY k.station_id, k.as_of, k.pickup_count_5h, k.dropoff_count_5h
