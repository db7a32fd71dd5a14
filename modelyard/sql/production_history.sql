-- Production moves per model in time order, repeats of the preceding version dropped.
WITH ordered AS (
  SELECT *, LAG(model_version) OVER (
      PARTITION BY model_name ORDER BY moved_ts, CAST(model_version AS DECIMAL(38,0))) AS prev_event_version
  FROM alias_events WHERE alias = 'production'),
kept AS (SELECT * FROM ordered WHERE prev_event_version IS NULL OR prev_event_version <> model_version)
SELECT model_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY moved_ts, CAST(model_version AS DECIMAL(38,0))) AS INTEGER) AS seq,
       model_version,
       LAG(model_version) OVER (PARTITION BY model_name ORDER BY moved_ts, CAST(model_version AS DECIMAL(38,0))) AS previous_version,
       approved_by, moved_ts
FROM kept
