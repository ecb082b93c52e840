WITH counts AS (
  SELECT australian_port,
         CAST(count(*) FILTER (WHERE passengers_in > passengers_out) AS BIGINT) AS passenger_in_count,
         CAST(count(*) FILTER (WHERE passengers_in < passengers_out) AS BIGINT) AS passenger_out_count,
         CAST(count(*) FILTER (WHERE freight_in_tonnes > freight_out_tonnes) AS BIGINT) AS freight_in_count,
         CAST(count(*) FILTER (WHERE freight_in_tonnes < freight_out_tonnes) AS BIGINT) AS freight_out_count,
         CAST(count(*) FILTER (WHERE mail_in_tonnes > mail_out_tonnes) AS BIGINT) AS mail_in_count,
         CAST(count(*) FILTER (WHERE mail_in_tonnes < mail_out_tonnes) AS BIGINT) AS mail_out_count
  FROM city_pairs
  WHERE australian_port IS NOT NULL
  GROUP BY australian_port
)
SELECT *, CAST(row_number() OVER (ORDER BY passenger_in_count DESC, australian_port) AS INTEGER) AS position
FROM counts
WHERE passenger_in_count + passenger_out_count + freight_in_count + freight_out_count + mail_in_count + mail_out_count > 0
