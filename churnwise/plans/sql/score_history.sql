-- Periods in which one score was in force, per customer and model.
-- key: customerID, model, valid_from
WITH valid AS (
  SELECT DISTINCT ON (score_id) * FROM risk_scores
  WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability BETWEEN 0 AND 1
), rows AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY customerID, model, scored_at ORDER BY score_id DESC) = 1
), marked AS (
  SELECT *, churn_probability IS DISTINCT FROM lag(churn_probability) OVER (PARTITION BY customerID, model ORDER BY scored_at) AS starts FROM rows
), periods AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY customerID, model ORDER BY scored_at) AS period FROM marked
), totals AS (
  SELECT customerID, model, period, min(scored_at) AS valid_from, any_value(churn_probability) AS churn_probability,
         count(*)::BIGINT AS scores, min(received_at) AS known_from
  FROM periods GROUP BY customerID, model, period
)
SELECT customerID, model, valid_from, lead(valid_from) OVER (PARTITION BY customerID, model ORDER BY valid_from) AS valid_to,
       churn_probability, scores, known_from
FROM totals
