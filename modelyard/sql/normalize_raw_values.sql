-- Every listed line with its normalised, typed values.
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
SELECT file_id, customerID, Contract, Churn, SeniorCitizen, tenure, MonthlyCharges, TotalCharges, total_blank,
       (CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END)::INTEGER AS churn_label
FROM normalized
