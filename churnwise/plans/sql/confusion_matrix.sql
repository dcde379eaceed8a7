-- Confusion counts of each stored score model at threshold 0.5.
-- key: model
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), labels AS (
  SELECT s.customerID,
         CASE WHEN lower(trim(s.Churn, ws.c)) IN ('yes', 'y', 'true', '1') THEN 1
              WHEN lower(trim(s.Churn, ws.c)) IN ('no', 'n', 'false', '0') THEN 0 END AS y
  FROM (SELECT DISTINCT ON (customerID) customerID, Churn FROM subscribers) s, ws
), cur AS (
  SELECT model, customerID, churn_probability AS p
  FROM risk_scores
  WHERE model IN ('logit_baseline', 'forest_balanced') AND churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY model, customerID ORDER BY scored_at DESC, score_id DESC) = 1
), rows_ AS (
  SELECT cur.model, cur.customerID, cur.p, l.y FROM cur JOIN labels l USING (customerID) WHERE l.y IS NOT NULL
), conf AS (
  SELECT model, count(*) FILTER (WHERE y = 0 AND p < 0.5) AS tn, count(*) FILTER (WHERE y = 0 AND p >= 0.5) AS fp,
         count(*) FILTER (WHERE y = 1 AND p < 0.5) AS fn, count(*) FILTER (WHERE y = 1 AND p >= 0.5) AS tp
  FROM rows_ GROUP BY model
)
SELECT model, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp FROM conf
