SELECT month, australian_port, foreign_port, country,
       CASE WHEN passengers_in < passengers_out THEN 'OUT' WHEN passengers_in > passengers_out THEN 'IN' ELSE 'SAME' END AS passenger_in_out,
       CASE WHEN freight_in_tonnes < freight_out_tonnes THEN 'OUT' WHEN freight_in_tonnes > freight_out_tonnes THEN 'IN' ELSE 'SAME' END AS freight_in_out,
       CASE WHEN mail_in_tonnes < mail_out_tonnes THEN 'OUT' WHEN mail_in_tonnes > mail_out_tonnes THEN 'IN' ELSE 'SAME' END AS mail_in_out
FROM city_pairs
