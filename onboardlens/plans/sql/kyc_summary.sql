-- Per-user identity-check summary, ids without a user included.
WITH latest AS (
    SELECT user_id, kyc_status FROM (
        SELECT user_id, kyc_status,
               row_number() OVER (PARTITION BY user_id
                                  ORDER BY (kyc_started_at IS NULL) DESC, kyc_started_at DESC,
                                           kyc_status DESC) AS rn
        FROM kyc_checks WHERE kyc_status IS NOT NULL) WHERE rn = 1)
SELECT k.user_id, min(k.kyc_started_at) AS first_kyc_started_at,
       min(k.kyc_completed_at) AS first_kyc_completed_at, any_value(l.kyc_status) AS kyc_status,
       coalesce(any_value(l.kyc_status) = 'APPROVED', false) AS has_kyc_approved
FROM kyc_checks k LEFT JOIN latest l ON k.user_id = l.user_id GROUP BY k.user_id
