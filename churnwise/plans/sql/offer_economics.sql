-- Per customer and offer: expected loss, cost, rate, saved revenue and profit.
-- key: customerID, offer_name
WITH cur AS (
  SELECT customerID, churn_probability AS p
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), cust AS (
  SELECT DISTINCT ON (customerID) customerID, MonthlyCharges FROM subscribers
), base AS (
  SELECT c.customerID, cur.p, 12.0 * c.MonthlyCharges AS clv, cur.p * (12.0 * c.MonthlyCharges) AS L
  FROM cust c JOIN cur USING (customerID)
  WHERE c.MonthlyCharges IS NOT NULL AND NOT isnan(c.MonthlyCharges)
)
SELECT b.customerID, o.offer_name, b.L AS expected_loss, o.cost, o.success_rate,
       b.L * o.success_rate AS expected_saved_revenue,
       b.L * o.success_rate - o.cost AS expected_profit
FROM base b CROSS JOIN offers o
