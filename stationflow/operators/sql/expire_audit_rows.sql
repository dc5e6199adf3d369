-- Stored feature rows younger than 14 days at 2026-03-20 00:00 UTC.
SELECT city_id, station_id, feature_name, window_len, value, make_timestamp(epoch_us(as_of)) AS as_of, event_date
FROM station_features WHERE epoch_us(as_of) > epoch_us(TIMESTAMPTZ '2026-03-06 00:00:00+00')
