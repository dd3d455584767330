-- over: referral_funnel
-- The refreshed funnel table after every batch equals the funnel computed over the whole input.
SELECT * FROM referral_funnel
