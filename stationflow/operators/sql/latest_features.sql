-- Newest stored row per station, feature and window length; ties to the greatest value,
-- then the greatest non-null city_id and event_date among the tied rows.
WITH r AS (
  SELECT *, rank() OVER (PARTITION BY station_id, feature_name, window_len
                         ORDER BY as_of DESC, value DESC NULLS LAST) AS rk
  FROM station_features
)
SELECT max(city_id) AS city_id, station_id, feature_name, window_len, any_value(value) AS value,
       make_timestamp(epoch_us(any_value(as_of))) AS as_of, max(event_date) AS event_date
FROM r WHERE rk = 1 GROUP BY station_id, feature_name, window_len
