-- Customers ranked by their current forest score with an 80th-percentile high-risk flag.
-- key: customerID
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), cur AS (
  SELECT customerID, churn_probability AS p
  FROM risk_scores
  WHERE model = 'forest_balanced' AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
), rows_ AS (
  SELECT s.customerID, trim(s.Churn, ws.c) AS Churn, cur.p
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers) s JOIN cur USING (customerID), ws
)
SELECT customerID, Churn, p AS churn_probability,
       row_number() OVER (ORDER BY p DESC, customerID)::BIGINT AS risk_rank,
       CASE WHEN p >= (SELECT quantile_cont(p, 0.8) FROM rows_) THEN 'High Risk' ELSE 'Lower Risk' END AS risk_segment
FROM rows_
