-- Raw events per event_date.
SELECT event_date, count(*)::BIGINT AS n_events FROM ride_events GROUP BY event_date
