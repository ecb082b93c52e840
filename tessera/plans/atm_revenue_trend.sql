SELECT atm_attached_to, regr_slope(revenue, rating) AS slope, regr_intercept(revenue, rating) AS intercept,
       CAST(regr_count(revenue, rating) AS BIGINT) AS n
FROM atm_sites WHERE split = 'train' AND atm_attached_to IS NOT NULL GROUP BY atm_attached_to
