-- Each station's newest five-hour pickup and dropoff counts as columns.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, feature_name, window_len
                               ORDER BY as_of DESC, value DESC NULLS LAST) AS rn
  FROM station_features
  WHERE window_len = '5h' AND feature_name IN ('pickup_count', 'dropoff_count')
)
SELECT station_id,
       max(value) FILTER (WHERE feature_name = 'pickup_count') AS pickup_count,
       max(value) FILTER (WHERE feature_name = 'dropoff_count') AS dropoff_count
FROM r WHERE rn = 1 GROUP BY station_id
