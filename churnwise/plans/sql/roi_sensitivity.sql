-- Profit and net ROI at 100 target rates for save probabilities 0.1, 0.2, 0.3 at cost 60.
-- key: save_prob, target_rate
WITH cur AS (
  SELECT customerID, churn_probability AS p
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), cust AS (
  SELECT DISTINCT ON (customerID) customerID, MonthlyCharges FROM subscribers
), base AS (
  SELECT cur.customerID, cur.p, 12.0 * c.MonthlyCharges AS clv
  FROM cur JOIN cust c USING (customerID)
  WHERE c.MonthlyCharges IS NOT NULL AND NOT isnan(c.MonthlyCharges)
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY p DESC, customerID) AS r FROM base
), grid AS (
  SELECT k, (SELECT count(*) FROM base) * k // 100 AS n FROM range(1, 101) t(k)
), scen AS (
  SELECT * FROM (VALUES ('0.1', 0.1::DOUBLE), ('0.2', 0.2::DOUBLE), ('0.3', 0.3::DOUBLE)) v(scenario, s)
), prefix AS (
  SELECT s.scenario, s.s, g.k, g.n, coalesce(sum(r.p * r.clv * s.s), 0.0) - 60.0 * g.n AS profit
  FROM scen s CROSS JOIN grid g LEFT JOIN ranked r ON r.r <= g.n
  GROUP BY s.scenario, s.s, g.k, g.n
)
SELECT scenario, s AS save_prob, k / 100 AS target_rate, n::BIGINT AS customers_targeted, profit,
       CASE WHEN n = 0 THEN 0.0 ELSE profit / (60.0 * n) END AS roi
FROM prefix
