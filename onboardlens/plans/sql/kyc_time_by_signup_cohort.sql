-- Hours to first identity-check completion per monthly sign-up cohort, approved users.
SELECT CAST(date_trunc('month', signup_at) AS DATE) AS cohort_month,
       CAST(count(*) AS BIGINT) AS users, avg(time_to_kyc_hours) AS avg_hours,
       quantile_cont(time_to_kyc_hours, 0.5) AS median_hours,
       quantile_cont(time_to_kyc_hours, 0.9) AS p90_hours
FROM dim_users WHERE has_kyc_approved AND time_to_kyc_hours IS NOT NULL GROUP BY 1
