-- Greatest difference between a day's and the seven earlier days' shares of values up to any number.
WITH v AS (
    SELECT feature_name, window_len, make_timestamp(epoch_us(as_of) - 1)::DATE AS day, value
    FROM station_features WHERE value IS NOT NULL AND NOT isnan(value)
), both_sets AS (
    SELECT d.feature_name, d.window_len, d.day, v.value, v.day = d.day AS today
    FROM (SELECT DISTINCT feature_name, window_len, day FROM v) d JOIN v USING (feature_name, window_len)
    WHERE v.day BETWEEN d.day - 7 AND d.day
), shares AS (
    SELECT feature_name, window_len, day,
        count(*) FILTER (today) OVER upto AS day_upto, count(*) FILTER (NOT today) OVER upto AS before_upto,
        count(*) FILTER (today) OVER whole AS n_day, count(*) FILTER (NOT today) OVER whole AS n_before
    FROM both_sets
    WINDOW upto AS (PARTITION BY feature_name, window_len, day ORDER BY value), whole AS (PARTITION BY feature_name, window_len, day)
)
SELECT feature_name, window_len, day, n_day, n_before, max(abs(day_upto / n_day - before_upto / n_before)) AS drift
FROM shares WHERE n_before > 0 GROUP BY ALL
