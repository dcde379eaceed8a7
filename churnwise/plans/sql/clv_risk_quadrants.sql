-- The 200 highest-priority high-risk, high-value customers by score x historical value.
-- key: customerID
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
), base AS (
  SELECT s.customerID, trim(s.Churn, ws.c) AS Churn, s.MonthlyCharges, s.tenure,
         s.MonthlyCharges * s.tenure AS proxy_clv, cur.p
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers) s JOIN cur USING (customerID), ws
  WHERE s.MonthlyCharges IS NOT NULL AND NOT isnan(s.MonthlyCharges) AND s.tenure IS NOT NULL
), thr AS (
  SELECT quantile_cont(proxy_clv, 0.5) AS t FROM base
)
SELECT customerID, Churn, MonthlyCharges, tenure, proxy_clv, p AS churn_probability, p * proxy_clv AS risk_value_score,
       row_number() OVER (ORDER BY p * proxy_clv DESC, customerID)::INT AS priority_rank
FROM base, thr
WHERE p >= 0.5 AND proxy_clv >= t
QUALIFY row_number() OVER (ORDER BY p * proxy_clv DESC, customerID) <= 200
