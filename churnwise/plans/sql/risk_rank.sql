-- Unique rank of every scored id by current score, riskiest first, ties by id.
-- key: customerID
WITH cur AS (
  SELECT customerID, churn_probability AS p, CLV
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT customerID, p AS churn_probability, row_number() OVER (ORDER BY p DESC, customerID)::BIGINT AS risk_rank
FROM cur
