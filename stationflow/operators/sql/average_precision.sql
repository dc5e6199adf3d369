-- Average precision per model: sum of precision times recall gained at each distinct score.
WITH c AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE score IS NOT NULL GROUP BY model, score
), r AS (
  SELECT model, pos, neg,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp
  FROM c
)
SELECT model, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 THEN sum(pos * tp::DOUBLE / (tp + fp)) / sum(pos) END AS average_precision
FROM r GROUP BY model
