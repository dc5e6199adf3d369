-- All stored feature rows of station B_0000000 with window length 5h.
SELECT city_id, station_id, feature_name, window_len, value, make_timestamp(epoch_us(as_of)) AS as_of, event_date
FROM station_features WHERE station_id = 'B_0000000' AND window_len = '5h'
