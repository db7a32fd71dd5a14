-- Missing, extra and reordered header names of every landed file.
WITH req AS (
  SELECT ['customerID', 'SeniorCitizen', 'tenure', 'Contract', 'InternetService', 'PaymentMethod', 'TechSupport',
          'PaperlessBilling', 'MonthlyCharges', 'TotalCharges', 'Churn'] AS req),
h AS (SELECT f.file_id, f.file_path, f.header, string_split(f.header, ',') AS names, r.req FROM landed_files f, req r)
SELECT file_id, file_path AS source_file,
       CASE WHEN header IS NULL THEN list_sort(req)
            ELSE list_sort(list_filter(req, lambda x: NOT list_contains(names, x))) END AS missing_columns,
       CASE WHEN header IS NULL THEN []::VARCHAR[]
            ELSE list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(req, x)))) END AS extra_columns,
       COALESCE(header IS NOT NULL AND len(names) = 11 AND len(list_distinct(names)) = 11
                AND len(list_filter(req, lambda x: NOT list_contains(names, x))) = 0 AND names <> req, FALSE) AS reordered,
       header IS NULL AS empty_file
FROM h
