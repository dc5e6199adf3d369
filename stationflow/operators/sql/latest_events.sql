-- The ten newest raw events by event time, ties broken by id, station, kind and delta.
SELECT event_id, station_id, city_id, make_timestamp(epoch_us(ts_iso)) AS ts_iso, kind, delta, event_date
FROM ride_events
ORDER BY ts_iso DESC, event_id, station_id, kind, delta
LIMIT 10
