SELECT official_code_suburb, official_name_suburb,
       CASE WHEN regexp_full_match(trim(split_part(geo_point, ',', 1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND regexp_full_match(trim(substr(geo_point, strpos(geo_point, ',') + 1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND strpos(geo_point, ',') > 0
            THEN CAST(trim(substr(geo_point, strpos(geo_point, ',') + 1)) AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(trim(split_part(geo_point, ',', 1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND regexp_full_match(trim(substr(geo_point, strpos(geo_point, ',') + 1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND strpos(geo_point, ',') > 0
            THEN CAST(trim(split_part(geo_point, ',', 1)) AS DOUBLE) END AS lat
FROM suburbs
