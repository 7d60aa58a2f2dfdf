SELECT dataset, column_name, 'missing' AS issue, missing_count AS affected, missing_pct AS pct,
       CASE WHEN pct > 50 THEN 'drop_column' WHEN pct > 20 THEN 'impute_or_drop_rows' ELSE 'impute' END AS action,
       CASE WHEN pct > 20 THEN 'HIGH' WHEN pct > 5 THEN 'MEDIUM' ELSE 'LOW' END AS priority
FROM $missing_values
UNION ALL
SELECT dataset, 'Full Row', 'duplicates', duplicate_rows, duplicate_pct, 'remove_duplicates', 'MEDIUM'
FROM $duplicate_rows WHERE duplicate_rows > 0
UNION ALL
SELECT dataset, column_name, 'outliers', outlier_count, outlier_pct, 'treat_outliers', 'MEDIUM'
FROM $iqr_outliers WHERE outlier_pct > 5
