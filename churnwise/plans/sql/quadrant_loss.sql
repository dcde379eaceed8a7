-- Total expected loss, value and customers per relative risk-value segment.
-- key: quadrant_segment
WITH cur AS (
  SELECT customerID, churn_probability AS p, CLV
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), cust AS (
  SELECT customerID, tenure, CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS m
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers)
), base AS (
  SELECT c.customerID, cur.p, 12.0 * c.m AS clv, cur.p * (12.0 * c.m) AS L
  FROM cust c JOIN cur USING (customerID) WHERE c.m IS NOT NULL
), cuts AS (
  SELECT quantile_cont(p, 0.8) AS thr, avg(clv) AS mean_clv FROM base
), seg AS (
  SELECT b.*, CASE WHEN p >= thr THEN 'High Risk' ELSE 'Normal Risk' END AS risk_segment,
         CASE WHEN p >= thr AND clv >= mean_clv THEN 'High Risk - High Value'
              WHEN p >= thr THEN 'High Risk - Low Value'
              WHEN clv >= mean_clv THEN 'Low Risk - High Value'
              ELSE 'Low Risk - Low Value' END AS quadrant_segment
  FROM base b, cuts
)
SELECT quadrant_segment, count(*)::BIGINT AS customers, sum(L) AS total_expected_loss, sum(clv) AS total_clv,
       sum(L) / (SELECT sum(L) FROM seg) AS share_of_loss
FROM seg GROUP BY quadrant_segment
