-- Latest valid score of each model per subscriber after merging every run in order.
-- key: customerID
WITH ids AS (
  SELECT DISTINCT customerID FROM subscribers
), best AS (
  SELECT s.customerID, s.model, s.churn_probability, s.scored_at, s.run_id
  FROM (SELECT DISTINCT ON (score_id) * FROM risk_scores) s JOIN ids USING (customerID)
  WHERE s.model IN ('logit_baseline', 'forest_balanced') AND churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY s.customerID, s.model ORDER BY s.scored_at DESC, s.score_id DESC) = 1
)
SELECT i.customerID,
       max(b.churn_probability) FILTER (WHERE b.model = 'logit_baseline') AS logit_probability,
       max(b.scored_at) FILTER (WHERE b.model = 'logit_baseline') AS logit_scored_at,
       max(b.churn_probability) FILTER (WHERE b.model = 'forest_balanced') AS forest_probability,
       max(b.scored_at) FILTER (WHERE b.model = 'forest_balanced') AS forest_scored_at,
       max(b.run_id)::BIGINT AS last_run_id
FROM ids i LEFT JOIN best b USING (customerID)
GROUP BY i.customerID
