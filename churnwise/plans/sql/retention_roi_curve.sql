-- Single-offer curve at cost 50 and success rate 0.25, ranking by probability.
-- key: target_pct
WITH cur AS (
  SELECT customerID, churn_probability AS p, CLV
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1 AND CLV IS NOT NULL AND NOT isnan(CLV)
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY p DESC, customerID) AS r FROM cur
), grid AS (
  SELECT k, (SELECT count(*) FROM cur) * k // 100 AS n FROM range(1, 101) t(k)
), curve AS (
  SELECT g.k, g.n, sum(r.p * r.CLV * 0.25) AS saved
  FROM grid g JOIN ranked r ON r.r <= g.n
  WHERE g.n > 0
  GROUP BY g.k, g.n
)
SELECT k / 100 AS target_rate, k::INT AS target_pct, n::BIGINT AS n_targeted,
       saved AS total_expected_saved_revenue, 50.0 * n AS total_retention_cost,
       saved - 50.0 * n AS total_expected_profit, (saved - 50.0 * n) / n AS avg_profit_per_targeted,
       row_number() OVER (ORDER BY saved - 50.0 * n DESC, k) = 1 AS is_best
FROM curve
