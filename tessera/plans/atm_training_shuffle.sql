SELECT site_id, row_number() OVER (ORDER BY md5('1' || site_id), site_id) AS position
FROM atm_sites WHERE split = 'train'
