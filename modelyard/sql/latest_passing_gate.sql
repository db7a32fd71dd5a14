-- Newest passing metrics record per registered version.
SELECT model_name, model_version, model_run_id, training_batch_id, environment, test_roc_auc, registered_ts
FROM (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY model_name, model_version ORDER BY registered_ts DESC, model_run_id DESC) AS rn
  FROM model_metrics WHERE gate_passed) m
WHERE rn = 1
