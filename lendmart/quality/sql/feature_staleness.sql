-- The labels by the age of their features at the loan's start.
SELECT date_diff('month', feature_date, loan_start_date)::INTEGER AS months_old, count(*) AS loans,
       count(*) FILTER (type_of_loan IS NOT NULL) AS with_financials,
       count(*) FILTER (clicks IS NOT NULL) AS with_clickstream,
       count(*) FILTER (label = 1) AS defaults, count(*) FILTER (label = 1) / count(*) AS default_rate
FROM (SELECT *, coalesce(*COLUMNS('^fe_')) AS clicks FROM labels_with_features)
GROUP BY months_old
