SELECT number_of_shops_around_atm, avg(rating) AS mean_rating, CAST(count(*) AS BIGINT) AS sites
FROM atm_sites WHERE split = 'train' AND number_of_shops_around_atm IS NOT NULL GROUP BY number_of_shops_around_atm
