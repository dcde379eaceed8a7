-- One row per score id with its columns unchanged and the number of copies delivered.
-- key: score_id
SELECT DISTINCT ON (score_id) score_id, run_id, model, customerID, churn_probability, CLV, scored_at, received_at,
       count(*) OVER (PARTITION BY score_id)::BIGINT AS copies
FROM risk_scores
