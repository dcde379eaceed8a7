-- Customers, cost, saved revenue and profit per profit-only choice; every option present.
-- key: option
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
  SELECT b.customerID, o.offer_name, o.cost, b.L * o.success_rate AS saved,
         b.L * o.success_rate - o.cost AS profit
  FROM base b CROSS JOIN offers o
  QUALIFY row_number() OVER (PARTITION BY b.customerID ORDER BY b.L * o.success_rate - o.cost DESC, o.offer_id) = 1
), choice AS (
  SELECT CASE WHEN profit > 0 THEN offer_name ELSE 'No Intervention' END AS option,
         CASE WHEN profit > 0 THEN cost ELSE 0.0 END AS c,
         CASE WHEN profit > 0 THEN saved ELSE 0.0 END AS s
  FROM forced
), opts AS (
  SELECT offer_name AS option FROM offers UNION ALL SELECT 'No Intervention'
)
SELECT o.option, count(ch.option)::BIGINT AS customers,
       coalesce(sum(ch.c), 0.0)::DOUBLE AS total_cost,
       coalesce(sum(ch.s), 0.0)::DOUBLE AS total_expected_saved_revenue,
       (coalesce(sum(ch.s), 0.0) - coalesce(sum(ch.c), 0.0))::DOUBLE AS total_profit
FROM opts o LEFT JOIN choice ch USING (option)
GROUP BY o.option
