-- Date, week, month and year fields of each user timestamp.
SELECT user_id,
       CAST(signup_at AS DATE) AS signup_at_date, CAST(date_trunc('week', signup_at) AS DATE) AS signup_at_week,
       CAST(date_trunc('month', signup_at) AS DATE) AS signup_at_month, CAST(year(signup_at) AS INTEGER) AS signup_at_year,
       CAST(first_kyc_started_at AS DATE) AS first_kyc_started_at_date,
       CAST(date_trunc('week', first_kyc_started_at) AS DATE) AS first_kyc_started_at_week,
       CAST(date_trunc('month', first_kyc_started_at) AS DATE) AS first_kyc_started_at_month,
       CAST(first_kyc_completed_at AS DATE) AS first_kyc_completed_at_date,
       CAST(date_trunc('week', first_kyc_completed_at) AS DATE) AS first_kyc_completed_at_week,
       CAST(date_trunc('month', first_kyc_completed_at) AS DATE) AS first_kyc_completed_at_month,
       CAST(card_activated_at AS DATE) AS card_activated_at_date,
       CAST(date_trunc('week', card_activated_at) AS DATE) AS card_activated_at_week,
       CAST(date_trunc('month', card_activated_at) AS DATE) AS card_activated_at_month,
       CAST(first_transaction_at AS DATE) AS first_transaction_at_date,
       CAST(date_trunc('week', first_transaction_at) AS DATE) AS first_transaction_at_week,
       CAST(date_trunc('month', first_transaction_at) AS DATE) AS first_transaction_at_month
FROM dim_users
