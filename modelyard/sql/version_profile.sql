-- Newest profile row per (model, version, feature) and whether the version covers all eleven features.
WITH latest AS (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY model_name, model_version, feature
      ORDER BY profiled_ts DESC, training_rows DESC, training_mean DESC) AS rn
  FROM training_profiles),
cover AS (
  SELECT model_name, model_version, COUNT(DISTINCT feature) = 11 AS complete
  FROM latest
  WHERE rn = 1 AND feature IN ('SeniorCitizen', 'tenure', 'MonthlyCharges', 'TotalCharges', 'avg_monthly_spend',
                               'spend_delta', 'is_month_to_month', 'is_fiber', 'is_echeck', 'has_tech_support',
                               'is_paperless')
  GROUP BY model_name, model_version)
SELECT l.model_name, l.model_version, l.feature, l.training_mean, l.training_stddev, l.training_rows, l.profiled_ts,
       COALESCE(c.complete, FALSE) AS complete
FROM latest l LEFT JOIN cover c ON c.model_name = l.model_name AND c.model_version = l.model_version
WHERE l.rn = 1
