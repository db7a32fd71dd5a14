-- Newest event per (model, alias): latest moved_ts, then greatest version as a number, then run id.
SELECT model_name, alias, model_version, model_run_id, moved_ts, approved_by
FROM (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY model_name, alias
      ORDER BY moved_ts DESC, CAST(model_version AS DECIMAL(38,0)) DESC, model_run_id DESC) AS rn
  FROM alias_events) e
WHERE rn = 1
