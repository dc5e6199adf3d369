-- Each station's daily events against the 0.9 quantile of all stations' days in the week before.
WITH c AS (
  SELECT CAST(make_timestamp(epoch_us(ts_iso)) AS DATE) AS day, station_id, count(*) AS n_events
  FROM ride_events GROUP BY ALL
), t AS (
  SELECT d.day, quantile_disc(c.n_events, 0.9) AS threshold
  FROM (SELECT DISTINCT day FROM c) d JOIN c ON c.day >= d.day - 7 AND c.day < d.day GROUP BY d.day
)
SELECT c.day, station_id, n_events, threshold, n_events >= threshold AS is_busy FROM c LEFT JOIN t ON c.day = t.day
