-- Precision and recall per model at every distinct score.
WITH c AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE score IS NOT NULL GROUP BY model, score
), r AS (
  SELECT model, score,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY model) AS P
  FROM c
)
SELECT model, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       tp::DOUBLE / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN tp::DOUBLE / P END AS recall
FROM r
