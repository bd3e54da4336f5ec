-- uses: posts
SELECT id, clock::DATE AS local_date, dayname(clock) AS day_of_week, hour(clock)::INT AS hour_of_day,
       monthname(clock) AS month, year(clock)::INT AS year, isodow(clock) >= 6 AS is_weekend
FROM (SELECT id, timezone('America/New_York', to_timestamp(floor(created_utc))) AS clock FROM posts)
