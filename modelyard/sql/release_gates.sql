-- Release gates of every trained, unregistered winner against its model's production champion.
WITH cur AS (
  SELECT model_name, model_version FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY model_name, alias
        ORDER BY moved_ts DESC, CAST(model_version AS DECIMAL(38,0)) DESC, model_run_id DESC) AS rn
    FROM alias_events WHERE alias = 'production') e
  WHERE rn = 1),
rec AS (
  SELECT model_name, model_version, test_roc_auc FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, model_version
                                 ORDER BY registered_ts DESC, model_run_id DESC) AS rn
    FROM model_metrics) m
  WHERE rn = 1),
champ AS (
  SELECT c.model_name, r.test_roc_auc AS champion_roc_auc
  FROM cur c LEFT JOIN rec r ON r.model_name = c.model_name AND r.model_version = c.model_version),
cand AS (
  SELECT t.*, ch.champion_roc_auc FROM training_runs t LEFT JOIN champ ch ON ch.model_name = t.model_name
  WHERE t.test_roc_auc IS NOT NULL AND t.run_id NOT IN (SELECT model_run_id FROM model_metrics)),
gated AS (
  SELECT *, COALESCE(test_roc_auc >= 0.75::DOUBLE, FALSE) AS minimum_roc_auc,
         COALESCE(test_average_precision >= 0.55::DOUBLE, FALSE) AS minimum_average_precision,
         COALESCE(test_f1 >= 0.55::DOUBLE, FALSE) AS minimum_f1,
         CASE WHEN champion_roc_auc IS NULL THEN TRUE
              ELSE COALESCE(test_roc_auc >= champion_roc_auc - 0.01::DOUBLE, FALSE) END AS champion_non_regression
  FROM cand)
SELECT run_id, model_name, training_batch_id, test_roc_auc, test_average_precision, test_f1, champion_roc_auc,
       minimum_roc_auc, minimum_average_precision, minimum_f1, champion_non_regression,
       minimum_roc_auc AND minimum_average_precision AND minimum_f1 AND champion_non_regression AS gate_passed
FROM gated
