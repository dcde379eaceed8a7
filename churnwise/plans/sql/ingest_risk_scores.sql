-- Latest valid score per (customer, model) with the number of distinct valid rows.
-- key: customerID, model
WITH latest AS (
  SELECT customerID, model, score_id, run_id, churn_probability, CLV, scored_at,
         count(*) OVER (PARTITION BY customerID, model) AS n_valid_rows
  FROM (SELECT DISTINCT ON (score_id) * FROM risk_scores)
  WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability >= 0 AND churn_probability <= 1 AND CLV IS NOT NULL AND NOT isnan(CLV)
  QUALIFY row_number() OVER (PARTITION BY customerID, model ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT customerID, model, score_id, run_id, churn_probability, CLV, scored_at, n_valid_rows::BIGINT AS n_valid_rows
FROM latest
