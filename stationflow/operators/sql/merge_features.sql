-- Stored feature rows after a keyed merge of the tumbling features of all events.
WITH src AS (
  SELECT max(city_id) AS city_id, station_id,
         CASE WHEN kind = 'pickup' THEN 'pickup_count' ELSE 'dropoff_count' END AS feature_name,
         CASE WHEN kind = 'pickup' THEN '30m' ELSE '60m' END AS window_len,
         count(*)::DOUBLE AS value, make_timestamp(end_us) AS as_of,
         CAST(make_timestamp(end_us - 1) AS DATE) AS event_date
  FROM (
    SELECT station_id, city_id, kind,
           (floor(epoch_us(ts_iso) / CASE WHEN kind = 'pickup' THEN 1800000000 ELSE 3600000000 END)::BIGINT + 1)
             * CASE WHEN kind = 'pickup' THEN 1800000000 ELSE 3600000000 END AS end_us
    FROM ride_events WHERE kind IN ('pickup', 'dropoff')
  ) GROUP BY station_id, kind, end_us
), tgt AS (
  SELECT city_id, station_id, feature_name, window_len, value, make_timestamp(epoch_us(as_of)) AS as_of, event_date
  FROM station_features
)
SELECT t.city_id, t.station_id, t.feature_name, t.window_len,
       CASE WHEN s.station_id IS NOT NULL THEN s.value ELSE t.value END AS value, t.as_of, t.event_date
FROM tgt t LEFT JOIN src s
  ON t.station_id = s.station_id AND t.feature_name = s.feature_name AND t.window_len = s.window_len AND t.as_of = s.as_of
UNION ALL
SELECT s.* FROM src s
WHERE NOT EXISTS (
  SELECT 1 FROM tgt t
  WHERE t.station_id = s.station_id AND t.feature_name = s.feature_name AND t.window_len = s.window_len AND t.as_of = s.as_of
)
