-- Per run and model: rows arriving more than a day late, their share, longest delay, arrival window.
-- key: run_id, model
WITH s AS (
  SELECT *, epoch_us(received_at) - epoch_us(scored_at) AS d FROM (SELECT DISTINCT ON (score_id) * FROM risk_scores)
)
SELECT run_id, model, count(*)::BIGINT AS rows, count(*) FILTER (WHERE d > 86400000000)::BIGINT AS late_rows,
       count(*) FILTER (WHERE d > 86400000000) / count(*) AS late_share,
       floor(max(d) / 1000000)::BIGINT AS max_delay_seconds, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM s GROUP BY run_id, model
