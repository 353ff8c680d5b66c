-- The date labels that reports use.
SELECT date_label FROM case_reports
