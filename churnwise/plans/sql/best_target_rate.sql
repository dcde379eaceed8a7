-- The most profitable target rate per strategy, lowest rate among ties.
-- key: strategy
WITH cur AS (
  SELECT customerID, churn_probability AS p
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), cust AS (
  SELECT DISTINCT ON (customerID) customerID, MonthlyCharges FROM subscribers
), base AS (
  SELECT c.customerID, 12.0 * c.MonthlyCharges AS clv, cur.p * (12.0 * c.MonthlyCharges) AS L
  FROM cust c JOIN cur USING (customerID)
  WHERE c.MonthlyCharges IS NOT NULL AND NOT isnan(c.MonthlyCharges)
), forced AS (
  SELECT b.customerID, b.clv, b.L, o.offer_name, o.cost, b.L * o.success_rate AS saved,
         b.L * o.success_rate - o.cost AS profit
  FROM base b CROSS JOIN offers o
  QUALIFY row_number() OVER (PARTITION BY b.customerID ORDER BY b.L * o.success_rate - o.cost DESC, o.offer_id) = 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY L DESC, customerID) AS r FROM forced
), grid AS (
  SELECT k, greatest(1, (SELECT count(*) FROM forced) * k // 100) AS n FROM range(1, 101) t(k)
), single AS (
  SELECT max(CASE WHEN offer_name LIKE 'A%' THEN cost END) AS ca, max(CASE WHEN offer_name LIKE 'A%' THEN success_rate END) AS ra,
         max(CASE WHEN offer_name LIKE 'B%' THEN cost END) AS cb, max(CASE WHEN offer_name LIKE 'B%' THEN success_rate END) AS rb,
         max(CASE WHEN offer_name LIKE 'C%' THEN cost END) AS cc, max(CASE WHEN offer_name LIKE 'C%' THEN success_rate END) AS rc
  FROM offers
), prefix AS (
  SELECT g.k, g.n, sum(r.clv) AS total_clv, sum(r.L) AS total_expected_loss, sum(r.saved) AS saved,
         sum(r.cost) AS cost, sum(r.profit) AS profit,
         count(*) FILTER (WHERE r.offer_name = 'A_Low_Cost') AS na,
         count(*) FILTER (WHERE r.offer_name = 'B_Medium_Cost') AS nb,
         count(*) FILTER (WHERE r.offer_name = 'C_High_Cost') AS nc
  FROM grid g JOIN ranked r ON r.r <= g.n
  GROUP BY g.k, g.n
), curve AS (
  SELECT k, 'Best Mixed Strategy' AS strategy, n, profit AS v FROM prefix
  UNION ALL SELECT k, 'A Only', n, ra * total_expected_loss - ca * n FROM prefix, single
  UNION ALL SELECT k, 'B Only', n, rb * total_expected_loss - cb * n FROM prefix, single
  UNION ALL SELECT k, 'C Only', n, rc * total_expected_loss - cc * n FROM prefix, single
)
SELECT strategy, k::INT AS best_target_rate_pct, n::BIGINT AS customers_targeted, v AS profit
FROM curve
QUALIFY row_number() OVER (PARTITION BY strategy ORDER BY v DESC, k) = 1
