-- Per-user card summary, ids without a user included.
WITH latest AS (
    SELECT user_id, card_type FROM (
        SELECT user_id, card_type,
               row_number() OVER (PARTITION BY user_id
                                  ORDER BY (card_activated_at IS NULL) DESC, card_activated_at DESC,
                                           card_type DESC) AS rn
        FROM card_activations WHERE card_type IS NOT NULL) WHERE rn = 1)
SELECT c.user_id, min(c.card_activated_at) AS card_activated_at,
       any_value(l.card_type) AS card_type,
       min(c.card_activated_at) IS NOT NULL AS has_card_activated
FROM card_activations c LEFT JOIN latest l ON c.user_id = l.user_id GROUP BY c.user_id
