-- Counts and spread of the monitoring line's scores per run and model.
-- key: run_id, model
WITH s AS (
  SELECT *, churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability >= 0 AND churn_probability <= 1 AS ok
  FROM (SELECT DISTINCT ON (score_id) * FROM risk_scores WHERE customerID = '0000-PROBE')
)
SELECT run_id, model, count(*)::BIGINT AS rows, count(*) FILTER (WHERE NOT ok)::BIGINT AS invalid_rows,
       min(churn_probability) FILTER (WHERE ok) AS min_probability, max(churn_probability) FILTER (WHERE ok) AS max_probability,
       avg(churn_probability) FILTER (WHERE ok) AS mean_probability, min(scored_at) AS first_scored_at,
       max(scored_at) AS last_scored_at
FROM s GROUP BY run_id, model
