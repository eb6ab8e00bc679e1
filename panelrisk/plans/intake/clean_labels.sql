SELECT customer_id, target AS raw_target,
       IF(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(text AS DOUBLE)),
          try_cast(text AS DOUBLE), NULL) AS target
FROM (SELECT *, trim(target, ' ') AS text FROM raw_labels)
