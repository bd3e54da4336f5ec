-- uses: daily_by_category
FROM daily_by_category
