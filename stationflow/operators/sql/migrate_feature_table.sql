-- One row per feature key under present names, with city and day filled in.
SELECT coalesce(f.city_id, s.city_id) AS city_id, f.station_id, f.feature_name, f.window_len, f.value, make_timestamp(f.us) AS as_of,
       CAST(make_timestamp(f.us - 1) AS DATE) AS event_date
FROM (
  SELECT station_id, CASE WHEN feature_name = 'pickups_count' THEN 'pickup_count' ELSE feature_name END AS feature_name, window_len,
         epoch_us(as_of) AS us, max(value) AS value, max(city_id) AS city_id
  FROM station_features GROUP BY 1, 2, 3, 4
) f LEFT JOIN stations s USING (station_id)
