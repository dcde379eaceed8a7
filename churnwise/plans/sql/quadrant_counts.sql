-- Customers per fixed quadrant, the missing quadrant included.
-- key: quadrant
WITH cur AS (
  SELECT customerID, churn_probability AS p, CLV
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), cust AS (
  SELECT customerID, tenure, CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS m
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers)
), prox AS (
  SELECT c.customerID, cur.p, c.m * c.tenure AS v FROM cust c LEFT JOIN cur USING (customerID)
), thr AS (
  SELECT quantile_cont(v, 0.5) AS t FROM prox WHERE p IS NOT NULL AND v IS NOT NULL
), quad AS (
  SELECT customerID, p, v, p * v AS score,
         CASE WHEN p IS NULL OR v IS NULL THEN NULL
              WHEN p < 0.5 AND v < t THEN 'Q1 LowRisk-LowCLV' WHEN p < 0.5 THEN 'Q2 LowRisk-HighCLV'
              WHEN v < t THEN 'Q3 HighRisk-LowCLV' ELSE 'Q4 HighRisk-HighCLV' END AS quadrant
  FROM prox, thr
)
SELECT quadrant, count(*)::BIGINT AS customers, count(*) / (SELECT count(*) FROM quad) AS share
FROM quad GROUP BY quadrant
