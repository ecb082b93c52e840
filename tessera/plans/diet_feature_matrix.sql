SELECT person, [CAST(gender AS DOUBLE), CAST(age AS DOUBLE), CAST(height AS DOUBLE), CAST(pre_weight AS DOUBLE), CAST(diet AS DOUBLE)] AS features,
       weight6weeks AS label
FROM diet_trials
