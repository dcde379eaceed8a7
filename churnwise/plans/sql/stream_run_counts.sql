-- Rows, valid rows, distinct customers, mean valid probability and high-risk rows per run and model.
-- key: run_id, model
WITH s AS (
  SELECT *, churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability >= 0 AND churn_probability <= 1 AND CLV IS NOT NULL AND NOT isnan(CLV) AS ok
  FROM (SELECT DISTINCT ON (score_id) * FROM risk_scores)
)
SELECT run_id, model, count(*)::BIGINT AS rows, count(*) FILTER (WHERE ok)::BIGINT AS valid_rows,
       count(DISTINCT customerID) FILTER (WHERE ok)::BIGINT AS customers,
       avg(churn_probability) FILTER (WHERE ok) AS mean_probability,
       count(*) FILTER (WHERE ok AND churn_probability >= 0.5)::BIGINT AS high_risk_rows
FROM s GROUP BY run_id, model
