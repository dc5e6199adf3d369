-- Running balance of bikes per station and instant, and whether its range so far fits the docks.
WITH moves AS (
    SELECT station_id, ts_iso, coalesce(sum(CASE WHEN kind = 'dropoff' THEN delta ELSE -delta END), 0)::BIGINT AS change
    FROM ride_events WHERE kind IN ('pickup', 'dropoff') GROUP BY ALL
), run AS (
    SELECT *, sum(change) OVER (PARTITION BY station_id ORDER BY ts_iso)::BIGINT AS balance FROM moves
), spread AS (
    SELECT *, greatest(0, max(balance) OVER w) - least(0, min(balance) OVER w) AS spread FROM run
    WINDOW w AS (PARTITION BY station_id ORDER BY ts_iso)
)
SELECT station_id, make_timestamp(epoch_us(ts_iso)) AS ts_iso, change, balance, capacity, spread <= capacity AS fits_capacity
FROM spread LEFT JOIN (SELECT station_id, capacity FROM stations) USING (station_id)
