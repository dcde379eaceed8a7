-- Per model: rows, missing or out-of-range probabilities, missing or negative values, unknown ids.
-- key: model
WITH s AS (
  SELECT DISTINCT ON (score_id) * FROM risk_scores
), ids AS (
  SELECT DISTINCT customerID FROM subscribers
)
SELECT model, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE churn_probability IS NULL OR isnan(churn_probability))::BIGINT AS missing_probability,
       count(*) FILTER (WHERE NOT isnan(churn_probability) AND (churn_probability < 0 OR churn_probability > 1))::BIGINT AS invalid_probability,
       count(*) FILTER (WHERE CLV IS NULL OR isnan(CLV))::BIGINT AS missing_value,
       count(*) FILTER (WHERE NOT isnan(CLV) AND CLV < 0)::BIGINT AS negative_value,
       count(DISTINCT customerID) FILTER (WHERE customerID NOT IN (SELECT customerID FROM ids))::BIGINT AS unknown_customers
FROM s GROUP BY model
