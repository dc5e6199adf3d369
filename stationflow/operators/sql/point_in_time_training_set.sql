-- Every station and whole hour with the newest stored values at or before it, and the net change of the three hours after it.
WITH bounds AS (
  SELECT min(epoch_us(ts_iso)) AS lo, max(epoch_us(ts_iso)) AS hi FROM ride_events
), used AS (
  SELECT station_id, feature_name, epoch_us(as_of) AS t, max(value) AS value
  FROM station_features
  WHERE value IS NOT NULL
    AND ((feature_name IN ('pickup_count', 'dropoff_count') AND window_len = '5h')
      OR (feature_name = 'avg_delta_pickup' AND window_len = '24h')
      OR (feature_name = 'is_peak_station' AND window_len = 'all_time'))
  GROUP BY ALL
), hours AS (
  SELECT s.station_id, h.h * 3600000000 AS t
  FROM (SELECT station_id, min(t) AS first FROM used GROUP BY 1) s, bounds,
       generate_series(ceil(lo / 3600000000)::BIGINT, floor(hi / 3600000000)::BIGINT - 3) h(h)
  WHERE h.h * 3600000000 >= s.first
), moves AS (
  SELECT station_id, epoch_us(ts_iso) AS t, CASE kind WHEN 'dropoff' THEN 1 ELSE -1 END AS net
  FROM ride_events WHERE kind IN ('pickup', 'dropoff')
), labels AS (
  SELECT h.station_id, h.t, sum(m.net) AS label
  FROM hours h JOIN moves m ON m.station_id = h.station_id AND m.t >= h.t AND m.t < h.t + 3 * 3600000000
  GROUP BY ALL
)
SELECT h.station_id, make_timestamp(h.t) AS label_time, p.value AS pickup_count_5h, d.value AS dropoff_count_5h,
       a.value AS avg_delta_pickup_24h, k.value AS is_peak_station, coalesce(l.label, 0)::BIGINT AS label
FROM hours h
ASOF LEFT JOIN (SELECT * FROM used WHERE feature_name = 'pickup_count') p ON p.station_id = h.station_id AND h.t >= p.t
ASOF LEFT JOIN (SELECT * FROM used WHERE feature_name = 'dropoff_count') d ON d.station_id = h.station_id AND h.t >= d.t
ASOF LEFT JOIN (SELECT * FROM used WHERE feature_name = 'avg_delta_pickup') a ON a.station_id = h.station_id AND h.t >= a.t
ASOF LEFT JOIN (SELECT * FROM used WHERE feature_name = 'is_peak_station') k ON k.station_id = h.station_id AND h.t >= k.t
LEFT JOIN labels l ON l.station_id = h.station_id AND l.t = h.t
