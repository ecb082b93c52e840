WITH m AS (SELECT count(DISTINCT month) AS months FROM city_pairs),
sums AS (
  SELECT country,
         coalesce(sum(passengers_in), 0) AS pi, coalesce(sum(passengers_out), 0) AS po,
         coalesce(sum(freight_in_tonnes), 0) AS fi, coalesce(sum(freight_out_tonnes), 0) AS fo,
         coalesce(sum(mail_in_tonnes), 0) AS mi, coalesce(sum(mail_out_tonnes), 0) AS mo
  FROM city_pairs WHERE country IS NOT NULL GROUP BY country
),
av AS (
  SELECT country, pi / months AS pi, po / months AS po, fi / months AS fi, fo / months AS fo,
         mi / months AS mi, mo / months AS mo
  FROM sums, m
)
SELECT country,
       round_even(pi * 100, 0) / 100 AS avg_passengers_in, round_even(po * 100, 0) / 100 AS avg_passengers_out,
       round_even(fi * 100, 0) / 100 AS avg_freight_in, round_even(fo * 100, 0) / 100 AS avg_freight_out,
       round_even(mi * 100, 0) / 100 AS avg_mail_in, round_even(mo * 100, 0) / 100 AS avg_mail_out,
       CAST(row_number() OVER (ORDER BY pi, country) AS INTEGER) AS position
FROM av
