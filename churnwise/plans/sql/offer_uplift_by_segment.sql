-- Profit-only offer plan per contract term and per payment method.
-- key: segment, level
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), cur AS (
  SELECT customerID, churn_probability AS p
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), cust AS (
  SELECT s.customerID, s.MonthlyCharges, trim(s.Contract, ws.c) AS Contract, trim(s.PaymentMethod, ws.c) AS PaymentMethod
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers) s, ws
), base AS (
  SELECT c.customerID, c.Contract, c.PaymentMethod, cur.p * (12.0 * c.MonthlyCharges) AS L
  FROM cust c JOIN cur USING (customerID)
  WHERE c.MonthlyCharges IS NOT NULL AND NOT isnan(c.MonthlyCharges)
), forced AS (
  SELECT b.*, o.offer_name, o.cost, b.L * o.success_rate AS saved, b.L * o.success_rate - o.cost AS profit
  FROM base b CROSS JOIN offers o
  QUALIFY row_number() OVER (PARTITION BY b.customerID ORDER BY b.L * o.success_rate - o.cost DESC, o.offer_id) = 1
), plan AS (
  SELECT Contract, PaymentMethod, profit > 0 AS take,
         CASE WHEN profit > 0 THEN cost ELSE 0.0 END AS c, CASE WHEN profit > 0 THEN saved ELSE 0.0 END AS s,
         CASE WHEN profit > 0 THEN profit ELSE 0.0 END AS pr
  FROM forced
), long AS (
  SELECT 'Contract' AS segment, Contract AS level, take, c, s, pr FROM plan
  UNION ALL SELECT 'PaymentMethod', PaymentMethod, take, c, s, pr FROM plan
)
SELECT segment, level, count(*)::BIGINT AS customers, count(*) FILTER (WHERE take)::BIGINT AS targeted,
       sum(c) AS total_cost, sum(s) AS total_expected_saved_revenue, sum(pr) AS total_profit
FROM long GROUP BY segment, level
