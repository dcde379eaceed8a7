-- Share of each feature level's scored customers that are high risk (80th percentile of score).
-- key: feature, level
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), cur AS (
  SELECT customerID, churn_probability AS p, CLV
  FROM risk_scores
  WHERE model = 'logit_baseline' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), scored AS (
  SELECT trim(s.Contract, ws.c) AS Contract, trim(s.PaymentMethod, ws.c) AS PaymentMethod,
         trim(s.InternetService, ws.c) AS InternetService, trim(s.TechSupport, ws.c) AS TechSupport,
         trim(s.OnlineSecurity, ws.c) AS OnlineSecurity, trim(s.PaperlessBilling, ws.c) AS PaperlessBilling,
         CAST(s.SeniorCitizen AS VARCHAR) AS SeniorCitizen, cur.p
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers) s JOIN cur USING (customerID), ws
), flagged AS (
  SELECT scored.*, CASE WHEN p >= (SELECT quantile_cont(p, 0.8) FROM scored) THEN 1 ELSE 0 END AS hi FROM scored
), longf AS (
  SELECT feature, level, hi FROM flagged UNPIVOT INCLUDE NULLS (level FOR feature IN
    (Contract, PaymentMethod, InternetService, TechSupport, OnlineSecurity, PaperlessBilling, SeniorCitizen))
)
SELECT feature, level, count(*)::BIGINT AS customers, sum(hi)::BIGINT AS high_risk_customers,
       avg(hi) AS high_risk_share
FROM longf GROUP BY feature, level
