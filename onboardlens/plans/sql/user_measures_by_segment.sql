-- User measures by country, device and marketing channel.
SELECT country, device, marketing_channel,
       CAST(count(user_id) AS BIGINT) AS dim_users_users_count,
       CAST(count_if(coalesce(kyc_status = 'APPROVED', false)) AS BIGINT) AS dim_users_approved_users,
       CAST(count_if(coalesce(has_card_activated, false)) AS BIGINT) AS dim_users_card_activated_users,
       CAST(count_if(coalesce(has_topup, false)) AS BIGINT) AS dim_users_topup_users,
       coalesce(sum(total_amount_eur), 0.0) AS dim_users_total_amount_all_users_eur,
       count_if(coalesce(has_card_activated, false)) / count(user_id) AS dim_users_card_activation_rate
FROM dim_users GROUP BY country, device, marketing_channel
