WITH s AS (
  SELECT official_code_suburb,
         CASE WHEN json_valid(geo_shape) THEN json_extract_string(geo_shape, '$.type') END AS type,
         CASE WHEN json_valid(geo_shape) THEN json_extract(geo_shape, '$.coordinates') END AS coords
  FROM suburbs
),
r AS (
  SELECT official_code_suburb,
         CASE WHEN type = 'Polygon' THEN TRY_CAST(coords AS DOUBLE[][][])[1]
              WHEN type = 'MultiPolygon' THEN TRY_CAST(coords AS DOUBLE[][][][])[1][1] END AS ring
  FROM s
)
SELECT official_code_suburb, CAST(v.i - 1 AS INTEGER) AS vertex, ring[v.i][1] AS lon, ring[v.i][2] AS lat
FROM r, LATERAL (SELECT unnest(range(1, len(ring) + 1)) AS i) v
WHERE ring IS NOT NULL
