-- Actual-by-predicted counts and accuracy per model at threshold 0.5.
WITH s AS (SELECT model, label, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS pred FROM model_scores WHERE score IS NOT NULL),
c AS (
  SELECT model,
         count(*) FILTER (WHERE label = 0 AND pred = 0)::BIGINT AS tn,
         count(*) FILTER (WHERE label = 0 AND pred = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE label = 1 AND pred = 0)::BIGINT AS fn,
         count(*) FILTER (WHERE label = 1 AND pred = 1)::BIGINT AS tp
  FROM s GROUP BY model
)
SELECT model, tn, fp, fn, tp, (tp + tn)::DOUBLE / (tn + fp + fn + tp) AS accuracy FROM c
