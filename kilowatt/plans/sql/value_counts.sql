-- Frequencies of the raw export's categorical codes.
SELECT 'paymentRequired' AS column_name, paymentRequired AS value, count(*) AS rows FROM charge_sessions WHERE paymentRequired IS NOT NULL GROUP BY 2
UNION ALL SELECT 'timezone', timezone, count(*) FROM charge_sessions WHERE timezone IS NOT NULL GROUP BY 2
UNION ALL SELECT 'clusterID', clusterID, count(*) FROM charge_sessions WHERE clusterID IS NOT NULL GROUP BY 2
