-- Per-class precision, recall, F1 and support with accuracy and averages; 0/0 is 0.
-- key: model, row_label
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
), k AS (
  SELECT model, tn, fp, fn, tp, tn + fp + fn + tp AS total,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1
  FROM conf
), f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            (tn + fp) / total AS w0, (fn + tp) / total AS w1
  FROM k
)
SELECT model, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, (fn + tp)::BIGINT FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, (tn + tp) / total, total::BIGINT FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total::BIGINT FROM f
UNION ALL SELECT model, 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total::BIGINT FROM f
