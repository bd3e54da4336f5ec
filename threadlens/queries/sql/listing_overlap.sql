WITH listings AS (SELECT listing, list(DISTINCT id) AS ids FROM raw_posts GROUP BY listing)
SELECT a.listing AS listing_a, b.listing AS listing_b, len(a.ids) AS posts_a, len(b.ids) AS posts_b,
       len(list_intersect(a.ids, b.ids)) AS shared, shared / (posts_a + posts_b - shared) AS jaccard
FROM listings a JOIN listings b ON a.listing < b.listing
