-- Each model's production version and that version's newest stored test ROC-AUC.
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
models AS (SELECT model_name FROM model_metrics UNION SELECT model_name FROM alias_events)
SELECT m.model_name, c.model_version AS champion_version, r.test_roc_auc AS champion_roc_auc
FROM models m
LEFT JOIN cur c ON c.model_name = m.model_name
LEFT JOIN rec r ON r.model_name = m.model_name AND r.model_version = c.model_version
