-- Area under the ROC curve per scoring run and model against the label.
-- key: run_id, model
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), labels AS (
  SELECT s.customerID,
         CASE WHEN lower(trim(s.Churn, ws.c)) IN ('yes', 'y', 'true', '1') THEN 1
              WHEN lower(trim(s.Churn, ws.c)) IN ('no', 'n', 'false', '0') THEN 0 END AS y
  FROM (SELECT DISTINCT ON (customerID) customerID, Churn FROM subscribers) s, ws
), per_run AS (
  SELECT run_id, model, customerID, churn_probability AS p
  FROM (SELECT DISTINCT ON (score_id) * FROM risk_scores)
  WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability >= 0 AND churn_probability <= 1
  QUALIFY row_number() OVER (PARTITION BY run_id, model, customerID ORDER BY scored_at DESC, score_id DESC) = 1
), r AS (
  SELECT pr.run_id, pr.model, pr.p, l.y,
         rank() OVER (PARTITION BY pr.run_id, pr.model ORDER BY pr.p)
           + (count(*) OVER (PARTITION BY pr.run_id, pr.model, pr.p) - 1) / 2.0 AS avg_rank
  FROM per_run pr JOIN labels l USING (customerID) WHERE l.y IS NOT NULL
)
SELECT run_id, model, count(*)::BIGINT AS rows, sum(y)::BIGINT AS positives,
       CASE WHEN sum(y) > 0 AND sum(y) < count(*) THEN
         (sum(CASE WHEN y = 1 THEN avg_rank ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * (count(*) - sum(y))) END AS roc_auc
FROM r GROUP BY run_id, model
