-- All stored feature rows, newest first.
SELECT city_id, station_id, feature_name, window_len, value, make_timestamp(epoch_us(as_of)) AS as_of, event_date
FROM station_features ORDER BY as_of DESC
