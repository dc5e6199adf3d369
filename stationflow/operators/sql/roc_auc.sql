-- Area under the ROC curve per model, tied pairs counted as half.
WITH c AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE score IS NOT NULL GROUP BY model, score
), r AS (
  SELECT model, pos, neg, sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp FROM c
)
SELECT model,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (tp - pos) + 0.5 * neg * pos)::DOUBLE / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM r GROUP BY model
