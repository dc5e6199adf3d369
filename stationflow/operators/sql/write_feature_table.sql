-- The stored feature rows, unchanged: what the day-partitioned table reads back.
SELECT city_id, station_id, feature_name, window_len, value, make_timestamp(epoch_us(as_of)) AS as_of, event_date
FROM station_features
