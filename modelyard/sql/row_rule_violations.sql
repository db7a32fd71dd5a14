-- One row per (listed line, broken row rule) with the raw text of the rule's field.
WITH
listed AS (
  SELECT r.* FROM customer_rows r WHERE r.file_id IN (SELECT file_id FROM landed_files)),
normalized AS (
  SELECT file_id, customerID, TotalCharges AS raw_total,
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
         COALESCE(trim(TotalCharges, ' ') = '', FALSE) AS total_blank,
         SeniorCitizen AS raw_senior, tenure AS raw_tenure, Contract AS raw_contract, MonthlyCharges AS raw_monthly,
         Churn AS raw_churn
  FROM listed)
SELECT file_id, customerID, 'missing_key' AS rule, customerID AS raw_value FROM normalized
  WHERE customerID IS NULL OR trim(customerID, ' ') = ''
UNION ALL SELECT file_id, customerID, 'contract_domain', raw_contract FROM normalized WHERE Contract IS NULL
UNION ALL SELECT file_id, customerID, 'label_domain', raw_churn FROM normalized
  WHERE NOT COALESCE(Churn IN ('Yes', 'No'), FALSE)
UNION ALL SELECT file_id, customerID, 'senior_domain', raw_senior FROM normalized
  WHERE NOT COALESCE(SeniorCitizen IN (0, 1), FALSE)
UNION ALL SELECT file_id, customerID, 'tenure_range', raw_tenure FROM normalized WHERE COALESCE(tenure < 0, TRUE)
UNION ALL SELECT file_id, customerID, 'monthly_range', raw_monthly FROM normalized
  WHERE COALESCE(MonthlyCharges < 0, TRUE)
UNION ALL SELECT file_id, customerID, 'total_range', raw_total FROM normalized
  WHERE raw_total IS NULL OR COALESCE(TotalCharges < 0, TRUE)
UNION ALL SELECT file_id, customerID, 'blank_total', raw_total FROM normalized
  WHERE total_blank AND COALESCE(tenure <> 0, TRUE)
