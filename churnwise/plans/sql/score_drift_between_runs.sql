-- Change of each customer's baseline score from the previous scored run to run 1006.
-- key: customerID
WITH per_run AS (
  SELECT customerID, run_id, churn_probability AS p
  FROM (SELECT DISTINCT ON (score_id) * FROM risk_scores)
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID, run_id ORDER BY scored_at DESC, score_id DESC) = 1
), cur AS (
  SELECT customerID, p FROM per_run WHERE run_id = 1006
), prev AS (
  SELECT customerID, run_id, p FROM per_run WHERE run_id < 1006
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY run_id DESC) = 1
)
SELECT c.customerID, c.p AS current_probability, pr.run_id AS previous_run_id, pr.p AS previous_probability,
       c.p - pr.p AS change,
       CASE WHEN c.p - pr.p > 0 THEN 'up' WHEN c.p - pr.p < 0 THEN 'down' ELSE 'same' END AS direction
FROM cur c JOIN prev pr USING (customerID)
