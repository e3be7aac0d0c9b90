-- The user dimension.
SELECT * FROM dim_users
