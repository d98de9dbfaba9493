SELECT * EXCLUDE (dimension), count(*) OVER () > 100 AS has_more
FROM $weekly_ranking
WHERE dimension = 'product'
QUALIFY revenue_rank <= 100
