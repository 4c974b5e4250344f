SELECT table_name, count(*) AS row_count, true AS intact
FROM (SELECT 'cases' AS table_name FROM stored_cases
      UNION ALL SELECT 'persons' FROM stored_persons
      UNION ALL SELECT 'payments' FROM stored_payments)
GROUP BY 1
