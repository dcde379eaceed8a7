-- Per stored model and score decile: customers, mean predicted probability, observed churn rate.
-- key: model, decile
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
), cuts AS (
  SELECT model, quantile_cont(p, 1 / 10) AS c1, quantile_cont(p, 2 / 10) AS c2, quantile_cont(p, 3 / 10) AS c3, quantile_cont(p, 4 / 10) AS c4, quantile_cont(p, 5 / 10) AS c5, quantile_cont(p, 6 / 10) AS c6, quantile_cont(p, 7 / 10) AS c7, quantile_cont(p, 8 / 10) AS c8, quantile_cont(p, 9 / 10) AS c9 FROM rows_ GROUP BY model
), tagged AS (
  SELECT r.model, r.p, r.y, (1 + (p > c1)::INT + (p > c2)::INT + (p > c3)::INT + (p > c4)::INT + (p > c5)::INT + (p > c6)::INT + (p > c7)::INT + (p > c8)::INT + (p > c9)::INT)::INT AS decile FROM rows_ r JOIN cuts USING (model)
)
SELECT model, decile, count(*)::BIGINT AS customers, avg(p) AS mean_probability, avg(y::DOUBLE) AS observed_churn_rate,
       min(p) AS min_probability, max(p) AS max_probability
FROM tagged GROUP BY model, decile
