-- The most profitable offer per customer, even at a loss; ties to the lower offer_id.
-- key: customerID
WITH cur AS (
  SELECT customerID, churn_probability AS p
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), cust AS (
  SELECT DISTINCT ON (customerID) customerID, MonthlyCharges FROM subscribers
), base AS (
  SELECT c.customerID, cur.p * (12.0 * c.MonthlyCharges) AS L
  FROM cust c JOIN cur USING (customerID)
  WHERE c.MonthlyCharges IS NOT NULL AND NOT isnan(c.MonthlyCharges)
), forced AS (
  SELECT b.customerID, b.L, o.offer_name, o.cost, o.success_rate,
         b.L * o.success_rate AS saved, b.L * o.success_rate - o.cost AS profit
  FROM base b CROSS JOIN offers o
  QUALIFY row_number() OVER (PARTITION BY b.customerID ORDER BY b.L * o.success_rate - o.cost DESC, o.offer_id) = 1
)
SELECT customerID, L AS expected_loss, offer_name AS forced_best_option, profit AS forced_best_profit,
       cost AS forced_best_cost, success_rate AS forced_best_success_rate,
       saved AS forced_best_expected_saved_revenue
FROM forced
