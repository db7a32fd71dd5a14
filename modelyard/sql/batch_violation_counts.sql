-- Per ledger batch: rule breach counts, conflicting keys, whether it passes and its first failed check.
WITH
batch_files AS (
  SELECT DISTINCT l.batch_id, f.file_id, f.file_path, f.header
  FROM ingestion_ledger l
  JOIN landed_files f ON f.file_path = l.source_file AND f.modified_ts = l.source_modified_ts
                     AND f.size_bytes = l.source_size),
lines AS (
  SELECT b.batch_id, b.file_path, r.* FROM customer_rows r JOIN batch_files b ON b.file_id = r.file_id),
norm AS (
  SELECT batch_id, file_path, file_id, customerID, InternetService, PaymentMethod, TechSupport, PaperlessBilling,
         TotalCharges AS raw_total,
         CASE upper(trim(Contract, ' ')) WHEN 'MONTH-TO-MONTH' THEN 'Month-to-month' WHEN 'ONE YEAR' THEN 'One year'
                                         WHEN 'TWO YEAR' THEN 'Two year' END AS Contract,
         upper(substr(trim(Churn, ' '), 1, 1)) || lower(substr(trim(Churn, ' '), 2)) AS Churn,
         CASE WHEN regexp_full_match(trim(SeniorCitizen, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(SeniorCitizen, ' ') AS INTEGER) END AS SeniorCitizen,
         CASE WHEN regexp_full_match(trim(tenure, ' '), '-?[0-9]+') THEN TRY_CAST(trim(tenure, ' ') AS INTEGER) END AS tenure,
         CASE WHEN regexp_full_match(trim(MonthlyCharges, ' '), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(MonthlyCharges, ' ') AS DOUBLE) END AS MonthlyCharges,
         CASE WHEN trim(TotalCharges, ' ') = '' THEN 0.0
              WHEN regexp_full_match(trim(TotalCharges, ' '), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges,
         COALESCE(trim(TotalCharges, ' ') = '', FALSE) AS total_blank
  FROM lines),
flagged AS (
  SELECT *,
         customerID IS NULL OR trim(customerID, ' ') = '' AS missing_key,
         Contract IS NULL AS contract_domain,
         NOT COALESCE(Churn IN ('Yes', 'No'), FALSE) AS label_domain,
         NOT COALESCE(SeniorCitizen IN (0, 1), FALSE) AS senior_domain,
         COALESCE(tenure < 0, TRUE) AS tenure_range,
         COALESCE(MonthlyCharges < 0, TRUE) AS monthly_range,
         raw_total IS NULL OR COALESCE(TotalCharges < 0, TRUE) AS total_range,
         total_blank AND COALESCE(tenure <> 0, TRUE) AS blank_total
  FROM norm),
conflict_keys AS (
  SELECT batch_id, customerID, SUM(copies) AS copies, COUNT(*) AS payloads FROM (
    SELECT batch_id, customerID, SeniorCitizen, tenure, Contract, InternetService, PaymentMethod, TechSupport,
           PaperlessBilling, MonthlyCharges, TotalCharges, Churn, COUNT(*) AS copies
    FROM norm GROUP BY ALL) d
  GROUP BY batch_id, customerID HAVING COUNT(*) > 1),
schema_bad AS (
  SELECT DISTINCT batch_id FROM batch_files
  WHERE header IS NULL OR len(list_filter(
      ['customerID', 'SeniorCitizen', 'tenure', 'Contract', 'InternetService', 'PaymentMethod', 'TechSupport',
       'PaperlessBilling', 'MonthlyCharges', 'TotalCharges', 'Churn'],
      lambda x: NOT list_contains(string_split(header, ','), x))) > 0),
counts AS (
  SELECT batch_id, COUNT(*) AS n_rows,
         COUNT_IF(missing_key) AS missing_key, COUNT_IF(contract_domain) AS contract_domain,
         COUNT_IF(label_domain) AS label_domain, COUNT_IF(senior_domain) AS senior_domain,
         COUNT_IF(tenure_range) AS tenure_range, COUNT_IF(monthly_range) AS monthly_range,
         COUNT_IF(total_range) AS total_range, COUNT_IF(blank_total) AS blank_total,
         COUNT_IF(InternetService IS NULL OR PaymentMethod IS NULL OR TechSupport IS NULL
                  OR PaperlessBilling IS NULL) AS null_flags
  FROM flagged GROUP BY batch_id),
status AS (
  SELECT a.batch_id, a.environment, a.input_role,
         COALESCE(c.n_rows, 0) AS n_rows, COALESCE(c.missing_key, 0) AS missing_key,
         COALESCE(c.contract_domain, 0) AS contract_domain, COALESCE(c.label_domain, 0) AS label_domain,
         COALESCE(c.senior_domain, 0) AS senior_domain, COALESCE(c.tenure_range, 0) AS tenure_range,
         COALESCE(c.monthly_range, 0) AS monthly_range, COALESCE(c.total_range, 0) AS total_range,
         COALESCE(c.blank_total, 0) AS blank_total, COALESCE(c.null_flags, 0) AS null_flags,
         (SELECT COUNT(*) FROM conflict_keys k WHERE k.batch_id = a.batch_id) AS conflicting_keys,
         a.batch_id IN (SELECT batch_id FROM schema_bad) AS schema_failed
  FROM (SELECT batch_id, MAX(environment) AS environment, MAX(input_role) AS input_role
        FROM ingestion_ledger GROUP BY batch_id) a
  LEFT JOIN counts c ON c.batch_id = a.batch_id),
decided AS (
  SELECT *, CASE WHEN n_rows = 0 THEN 'empty' WHEN schema_failed THEN 'schema'
                 WHEN missing_key + contract_domain + label_domain + senior_domain + tenure_range + monthly_range
                      + total_range > 0 THEN 'row_rules'
                 WHEN blank_total > 0 THEN 'blank_total' WHEN conflicting_keys > 0 THEN 'conflicts' END AS first_failure
  FROM status),
kept AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY batch_id, customerID
        ORDER BY file_path DESC, SeniorCitizen DESC NULLS LAST, tenure DESC NULLS LAST, Contract DESC NULLS LAST,
                 InternetService DESC NULLS LAST, PaymentMethod DESC NULLS LAST, TechSupport DESC NULLS LAST,
                 PaperlessBilling DESC NULLS LAST, MonthlyCharges DESC NULLS LAST, TotalCharges DESC NULLS LAST,
                 Churn DESC NULLS LAST) AS rn
    FROM norm) x
  WHERE rn = 1)
SELECT batch_id, environment, input_role, n_rows::BIGINT AS rows, missing_key::BIGINT AS missing_key,
       contract_domain::BIGINT AS contract_domain, label_domain::BIGINT AS label_domain,
       senior_domain::BIGINT AS senior_domain, tenure_range::BIGINT AS tenure_range,
       monthly_range::BIGINT AS monthly_range, total_range::BIGINT AS total_range,
       blank_total::BIGINT AS blank_total, conflicting_keys::BIGINT AS conflicting_keys,
       first_failure IS NULL AS passed, first_failure
FROM decided
