-- over: ad_totals
-- Every ad numbered by impressions (ties by id) with the first 20 characters of its title.
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, ad_id) AS INTEGER) AS rank, ad_id,
       left(title, 20) || '...' AS short_label, impressions
FROM ad_totals
