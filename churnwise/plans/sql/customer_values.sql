-- Historical and 12-month forward value, expected loss and risk-value score per customer.
-- key: customerID
WITH cur AS (
  SELECT customerID, churn_probability AS p, CLV
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), cust AS (
  SELECT customerID, tenure, CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS m
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers)
)
SELECT c.customerID, cur.p AS churn_probability, c.m * c.tenure AS historical_clv, 12.0 * c.m AS forward_clv,
       cur.p * (12.0 * c.m) AS expected_loss, cur.p * (c.m * c.tenure) AS risk_value_score
FROM cust c LEFT JOIN cur USING (customerID)
