-- The riskiest ceil(N x 0.2) scored ids, tagged as the top bucket.
-- key: customerID
WITH cur AS (
  SELECT customerID, churn_probability AS p, CLV
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), ranked AS (
  SELECT customerID, p AS churn_probability, row_number() OVER (ORDER BY p DESC, customerID)::BIGINT AS risk_rank
  FROM cur
)
SELECT customerID, churn_probability, risk_rank, 'top_20pct' AS risk_bucket
FROM ranked WHERE risk_rank <= ((SELECT count(*) FROM cur) + 4) // 5
