-- Churn rate per (batch, tenure bucket) over the Gold rows of every accepted ledger batch.
WITH batch_files AS (
  SELECT DISTINCT l.batch_id, f.file_id, f.file_path, f.header
  FROM ingestion_ledger l
  JOIN landed_files f ON f.file_path = l.source_file AND f.modified_ts = l.source_modified_ts
                     AND f.size_bytes = l.source_size),
lines AS (
  SELECT b.batch_id, b.file_path, r.*,
         trim(r.TotalCharges, ' ') AS t_total, trim(r.tenure, ' ') AS t_tenure, trim(r.SeniorCitizen, ' ') AS t_senior,
         trim(r.MonthlyCharges, ' ') AS t_monthly, trim(r.Churn, ' ') AS t_churn,
         upper(trim(r.Contract, ' ')) AS u_contract
  FROM customer_rows r JOIN batch_files b ON b.file_id = r.file_id),
norm AS (
  SELECT batch_id, file_path, customerID, InternetService, PaymentMethod, TechSupport, PaperlessBilling,
         CASE u_contract WHEN 'MONTH-TO-MONTH' THEN 'Month-to-month' WHEN 'ONE YEAR' THEN 'One year'
                         WHEN 'TWO YEAR' THEN 'Two year' END AS Contract,
         upper(substr(t_churn, 1, 1)) || lower(substr(t_churn, 2)) AS Churn,
         CASE WHEN regexp_full_match(t_senior, '-?[0-9]+') THEN TRY_CAST(t_senior AS INTEGER) END AS SeniorCitizen,
         CASE WHEN regexp_full_match(t_tenure, '-?[0-9]+') THEN TRY_CAST(t_tenure AS INTEGER) END AS tenure,
         CASE WHEN regexp_full_match(t_monthly, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_monthly AS DOUBLE) END AS MonthlyCharges,
         CASE WHEN t_total = '' THEN 0.0
              WHEN regexp_full_match(t_total, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_total AS DOUBLE) END AS TotalCharges,
         COALESCE(t_total = '', FALSE) AS total_blank
  FROM lines),
rules AS (
  SELECT batch_id, COUNT(*) AS n_lines,
         SUM(CASE WHEN customerID IS NULL OR trim(customerID, ' ') = '' OR Contract IS NULL
                       OR COALESCE(Churn IN ('Yes', 'No'), FALSE) = FALSE
                       OR COALESCE(SeniorCitizen IN (0, 1), FALSE) = FALSE
                       OR COALESCE(tenure >= 0, FALSE) = FALSE OR COALESCE(MonthlyCharges >= 0, FALSE) = FALSE
                       OR COALESCE(TotalCharges >= 0, FALSE) = FALSE
                       OR (total_blank AND COALESCE(tenure <> 0, TRUE)) THEN 1 ELSE 0 END) AS bad_lines,
         SUM(CASE WHEN InternetService IS NULL OR PaymentMethod IS NULL OR TechSupport IS NULL
                       OR PaperlessBilling IS NULL THEN 1 ELSE 0 END) AS null_flags
  FROM norm GROUP BY batch_id),
conflicts AS (
  SELECT batch_id, COUNT(*) AS n_conflicts FROM (
    SELECT batch_id, customerID FROM (
      SELECT DISTINCT batch_id, customerID, SeniorCitizen, tenure, Contract, InternetService, PaymentMethod,
             TechSupport, PaperlessBilling, MonthlyCharges, TotalCharges, Churn FROM norm) d
    GROUP BY batch_id, customerID HAVING COUNT(*) > 1) k
  GROUP BY batch_id),
schema_bad AS (
  SELECT DISTINCT batch_id FROM batch_files
  WHERE header IS NULL OR len(list_filter(
      ['customerID', 'SeniorCitizen', 'tenure', 'Contract', 'InternetService', 'PaymentMethod', 'TechSupport',
       'PaperlessBilling', 'MonthlyCharges', 'TotalCharges', 'Churn'],
      lambda x: NOT list_contains(string_split(header, ','), x))) > 0),
accepted AS (
  SELECT r.batch_id FROM rules r
  LEFT JOIN conflicts c ON c.batch_id = r.batch_id
  WHERE r.n_lines > 0 AND r.bad_lines = 0 AND r.null_flags = 0 AND COALESCE(c.n_conflicts, 0) = 0
    AND r.batch_id NOT IN (SELECT batch_id FROM schema_bad)),
gold AS (
  SELECT DISTINCT n.batch_id, n.customerID, n.tenure, CASE WHEN n.Churn = 'Yes' THEN 1 ELSE 0 END AS churn_label
  FROM norm n JOIN accepted a ON a.batch_id = n.batch_id)
SELECT batch_id AS _batch_id,
       CASE WHEN tenure <= 6 THEN '0-6m' WHEN tenure <= 24 THEN '7-24m' WHEN tenure <= 48 THEN '25-48m' ELSE '49m+' END AS tenure_bucket,
       AVG(churn_label) AS churn_rate, COUNT(*) AS n
FROM gold GROUP BY 1, 2
