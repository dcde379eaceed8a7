-- Each current score with the customer's charge and tenure; unmatched ids flagged.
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
SELECT cur.customerID, cur.p AS churn_probability, cur.CLV, c.m AS MonthlyCharges, c.tenure,
       c.customerID IS NOT NULL AS matched
FROM cur LEFT JOIN cust c USING (customerID)
