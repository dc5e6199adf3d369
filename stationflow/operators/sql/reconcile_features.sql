-- Keys on which the stored tumbling features and the raw events disagree.
WITH src AS (
  SELECT station_id, CASE WHEN kind = 'pickup' THEN 'pickup_count' ELSE 'dropoff_count' END AS feature_name,
         CASE WHEN kind = 'pickup' THEN '30m' ELSE '60m' END AS window_len, make_timestamp(end_us) AS as_of, count(*)::DOUBLE AS expected
  FROM (
    SELECT station_id, kind, (epoch_us(ts_iso) // step + 1) * step AS end_us
    FROM (SELECT *, CASE WHEN kind = 'pickup' THEN 1800000000 ELSE 3600000000 END AS step FROM ride_events WHERE kind IN ('pickup', 'dropoff'))
  ) GROUP BY ALL
), tgt AS (
  SELECT station_id, feature_name, window_len, make_timestamp(epoch_us(as_of)) AS as_of, value FROM station_features
  WHERE (feature_name, window_len) IN (('pickup_count', '30m'), ('dropoff_count', '60m'))
), j AS (
  SELECT station_id, feature_name, window_len, as_of, count(tgt.as_of) AS n_stored, max(value) AS stored_value, max(expected) AS expected_value,
         bool_or(value IS DISTINCT FROM expected) AS differs
  FROM tgt FULL JOIN src USING (station_id, feature_name, window_len, as_of) GROUP BY ALL
)
SELECT station_id, feature_name, window_len, as_of,
       CASE WHEN n_stored = 0 THEN 'missing' WHEN expected_value IS NULL THEN 'unfounded' ELSE 'different' END AS status,
       n_stored, stored_value, expected_value
FROM j WHERE differs OR expected_value IS NULL
