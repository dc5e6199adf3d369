-- Mean net change per station and UTC hour of day over the days each station has events.
WITH m AS (
  SELECT station_id, hour(make_timestamp(epoch_us(ts_iso))) AS hour,
         sum(CASE kind WHEN 'dropoff' THEN 1 ELSE -1 END) AS net
  FROM ride_events WHERE kind IN ('pickup', 'dropoff') GROUP BY 1, 2
), d AS (
  SELECT station_id, count(DISTINCT CAST(make_timestamp(epoch_us(ts_iso)) AS DATE)) AS n_days
  FROM ride_events GROUP BY 1
)
SELECT m.station_id, m.hour::INTEGER AS hour, d.n_days::BIGINT AS n_days, m.net::DOUBLE / d.n_days AS mean_net_change
FROM m JOIN d USING (station_id)
