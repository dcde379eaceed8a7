-- One nested record per stored model: confusion matrix, AUC, average precision, accuracy.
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
), ranked AS (
  SELECT model, y, p,
         rank() OVER (PARTITION BY model ORDER BY p) + (count(*) OVER (PARTITION BY model, p) - 1) / 2.0 AS avg_rank
  FROM rows_
), auc AS (
  SELECT model, count(*) AS n, sum(y) AS npos,
         (sum(CASE WHEN y = 1 THEN avg_rank ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0)
           / (sum(y) * (count(*) - sum(y))) AS roc_auc
  FROM ranked GROUP BY model
), thr AS (
  SELECT model, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS alln FROM rows_ GROUP BY model, p
), cum AS (
  SELECT model, pos, sum(pos) OVER (PARTITION BY model ORDER BY p DESC) AS cpos,
         sum(alln) OVER (PARTITION BY model ORDER BY p DESC) AS call,
         sum(pos) OVER (PARTITION BY model) AS P
  FROM thr
), ap AS (
  SELECT model, sum(pos / P * (cpos / call)) AS average_precision FROM cum GROUP BY model
), met AS (
  SELECT a.model, a.n, a.npos,
         CASE WHEN a.npos > 0 AND a.npos < a.n THEN a.roc_auc END AS roc_auc,
         CASE WHEN a.npos > 0 AND a.npos < a.n THEN ap.average_precision END AS average_precision
  FROM auc a JOIN ap USING (model)
)
SELECT c.model, [[c.tn, c.fp], [c.fn, c.tp]]::BIGINT[][] AS confusion_matrix, m.roc_auc, m.average_precision,
       CASE WHEN c.tn + c.fp > 0 AND c.fn + c.tp > 0 THEN (c.tn + c.tp) / (c.tn + c.fp + c.fn + c.tp) END AS accuracy
FROM conf c JOIN met m USING (model)
