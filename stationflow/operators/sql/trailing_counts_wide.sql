-- Two-hour trailing pickup and dropoff counts per station at 2026-03-09 18:00 UTC, as columns.
SELECT station_id,
       count(*) FILTER (WHERE kind = 'pickup')::BIGINT AS pickup_count,
       count(*) FILTER (WHERE kind = 'dropoff')::BIGINT AS dropoff_count,
       TIMESTAMP '2026-03-09 18:00:00' AS computed_at
FROM ride_events
WHERE epoch_us(ts_iso) >= epoch_us(TIMESTAMPTZ '2026-03-09 16:00:00+00')
  AND epoch_us(ts_iso) < epoch_us(TIMESTAMPTZ '2026-03-09 18:00:00+00')
GROUP BY station_id
