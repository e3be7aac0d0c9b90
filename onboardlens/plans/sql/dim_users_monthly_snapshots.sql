WITH d AS (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2025-07-01', INTERVAL 1 MONTH))::DATE AS day),
k AS (SELECT day, user_id, min(done) AS completed, arg_max(status, (kyc_started_at, status)) FILTER (status IS NOT NULL) AS status
      FROM (SELECT day, user_id, kyc_started_at, CASE WHEN kyc_completed_at < day THEN kyc_completed_at END AS done,
                   CASE WHEN kyc_completed_at IS NULL OR kyc_completed_at < day THEN kyc_status END AS status
            FROM d JOIN kyc_checks ON kyc_started_at < day) GROUP BY ALL),
c AS (SELECT day, user_id, arg_max(card_type, (card_activated_at, card_type)) FILTER (card_type IS NOT NULL) AS card_type
      FROM d JOIN card_activations ON card_activated_at < day GROUP BY ALL),
t AS (SELECT day, user_id, count(*) AS n, coalesce(sum(amount_eur) FILTER (NOT isnan(amount_eur)), 0.0) AS total
      FROM d JOIN account_transactions ON transaction_time < day GROUP BY ALL)
SELECT d.day, u.user_id, k.completed, k.status,
       CASE WHEN k.user_id IS NOT NULL THEN coalesce(k.status = 'APPROVED', false) END, c.card_type,
       CASE WHEN c.user_id IS NOT NULL THEN true END, t.n, t.total, CASE WHEN t.user_id IS NOT NULL THEN true END
FROM d JOIN app_users u ON u.signup_at < d.day LEFT JOIN k ON k.day = d.day AND k.user_id = u.user_id
LEFT JOIN c ON c.day = d.day AND c.user_id = u.user_id LEFT JOIN t ON t.day = d.day AND t.user_id = u.user_id
