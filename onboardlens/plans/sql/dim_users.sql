-- dim_users built from the four raw tables: one row per registered user.
WITH kyc_latest AS (
    SELECT user_id, kyc_status FROM (
        SELECT user_id, kyc_status,
               row_number() OVER (PARTITION BY user_id
                                  ORDER BY (kyc_started_at IS NULL) DESC, kyc_started_at DESC,
                                           kyc_status DESC) AS rn
        FROM kyc_checks WHERE kyc_status IS NOT NULL) WHERE rn = 1),
kyc_summary AS (
    SELECT k.user_id, min(k.kyc_started_at) AS first_kyc_started_at,
           min(k.kyc_completed_at) AS first_kyc_completed_at,
           any_value(l.kyc_status) AS kyc_status,
           coalesce(any_value(l.kyc_status) = 'APPROVED', false) AS has_kyc_approved
    FROM kyc_checks k LEFT JOIN kyc_latest l ON k.user_id = l.user_id GROUP BY k.user_id),
card_latest AS (
    SELECT user_id, card_type FROM (
        SELECT user_id, card_type,
               row_number() OVER (PARTITION BY user_id
                                  ORDER BY (card_activated_at IS NULL) DESC, card_activated_at DESC,
                                           card_type DESC) AS rn
        FROM card_activations WHERE card_type IS NOT NULL) WHERE rn = 1),
card_summary AS (
    SELECT c.user_id, min(c.card_activated_at) AS card_activated_at,
           any_value(l.card_type) AS card_type,
           min(c.card_activated_at) IS NOT NULL AS has_card_activated
    FROM card_activations c LEFT JOIN card_latest l ON c.user_id = l.user_id GROUP BY c.user_id),
tx_summary AS (
    SELECT user_id, min(transaction_time) AS first_transaction_at,
           CAST(count(transaction_time) AS BIGINT) AS total_transactions,
           coalesce(sum(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END), 0.0)
               AS total_amount_eur,
           min(transaction_time) IS NOT NULL AS has_topup
    FROM account_transactions GROUP BY user_id)
SELECT u.user_id, u.signup_at, u.country, u.device, u.marketing_channel,
       k.first_kyc_started_at, k.first_kyc_completed_at, k.kyc_status, k.has_kyc_approved,
       c.card_activated_at, c.card_type, c.has_card_activated,
       t.first_transaction_at, t.total_transactions, t.total_amount_eur, t.has_topup,
       date_diff('microsecond', u.signup_at, k.first_kyc_completed_at) / 3.6e9
           AS time_to_kyc_hours,
       date_diff('microsecond', k.first_kyc_completed_at, c.card_activated_at) / 3.6e9
           AS time_kyc_to_card_hours,
       date_diff('microsecond', c.card_activated_at, t.first_transaction_at) / 3.6e9
           AS time_card_to_first_tx_hours
FROM app_users u
LEFT JOIN kyc_summary k ON u.user_id = k.user_id
LEFT JOIN card_summary c ON u.user_id = c.user_id
LEFT JOIN tx_summary t ON u.user_id = t.user_id
