-- Counts, range, mean, spread and lower median per feature and month.
SELECT feature, snapshot_date, count(*) AS row_count, count(*) - count(value) AS missing, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       list_sort(list(value), 'ASC', 'NULLS LAST')[(count(value) + 1) // 2] AS median_value
FROM store_values
GROUP BY ALL
