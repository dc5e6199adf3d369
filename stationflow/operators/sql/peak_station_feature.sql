-- 1.0 for stations whose event count before 2026-03-16 reaches the interpolated 0.9 quantile.
WITH c AS (
  SELECT station_id, max(city_id) AS city_id, count(*) AS n FROM ride_events
  WHERE epoch_us(ts_iso) < epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00') GROUP BY station_id
), q AS (SELECT quantile_cont(n, 0.9) AS thr FROM c)
SELECT city_id, station_id, 'is_peak_station' AS feature_name, 'all_time' AS window_len,
       CASE WHEN n >= thr THEN 1.0 ELSE 0.0 END::DOUBLE AS value,
       TIMESTAMP '2026-03-16 00:00:00' AS as_of, DATE '2026-03-15' AS event_date
FROM c, q
