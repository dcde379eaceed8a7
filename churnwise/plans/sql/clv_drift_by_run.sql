-- Run-to-run change of each subscriber's customer value (CLV) and churn score per model.
-- key: customerID, model, run_id
WITH per_run AS (
  SELECT customerID, model, run_id, CLV AS clv,
         CASE WHEN churn_probability IS NOT NULL AND NOT isnan(churn_probability)
                   AND churn_probability >= 0 AND churn_probability <= 1 THEN churn_probability END AS p
  FROM (SELECT DISTINCT ON (score_id) * FROM risk_scores)
  WHERE CLV IS NOT NULL AND NOT isnan(CLV) AND CLV >= 0
    AND customerID IN (SELECT customerID FROM subscribers)
  QUALIFY row_number() OVER (PARTITION BY customerID, model, run_id ORDER BY scored_at DESC, score_id DESC) = 1
), paired AS (
  SELECT *, lag(run_id) OVER w AS previous_run_id, lag(clv) OVER w AS previous_clv,
         lag(p) OVER w AS previous_probability
  FROM per_run
  WINDOW w AS (PARTITION BY customerID, model ORDER BY run_id)
)
SELECT customerID, model, run_id, previous_run_id, clv, previous_clv, clv - previous_clv AS clv_change,
       CASE WHEN previous_clv <> 0 THEN 100.0 * (clv - previous_clv) / previous_clv END AS clv_change_pct,
       p AS churn_probability, previous_probability, p - previous_probability AS probability_change
FROM paired
WHERE previous_run_id IS NOT NULL
