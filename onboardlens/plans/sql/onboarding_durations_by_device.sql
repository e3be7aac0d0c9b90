-- Mean onboarding durations per device.
SELECT device, CAST(count(*) AS BIGINT) AS users,
       CAST(count(time_to_kyc_hours) AS BIGINT) AS n_to_kyc, avg(time_to_kyc_hours) AS avg_to_kyc_hours,
       CAST(count(time_kyc_to_card_hours) AS BIGINT) AS n_kyc_to_card, avg(time_kyc_to_card_hours) AS avg_kyc_to_card_hours,
       CAST(count(time_card_to_first_tx_hours) AS BIGINT) AS n_card_to_first_tx,
       avg(time_card_to_first_tx_hours) AS avg_card_to_first_tx_hours
FROM dim_users WHERE device IS NOT NULL GROUP BY 1
