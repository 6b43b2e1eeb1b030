SELECT trace_id, block_time, lower(hex(to_address)) AS contract,
       CASE WHEN regexp_full_match(key_hex, '([2-6].|7[^F])*(00)*')
            THEN rtrim(try(decode(unhex(key_hex))), chr(0)) END AS parameter_name,
       digits AS value_text, digits::DOUBLE AS value_double,
       digits IS DISTINCT FROM lag(digits) OVER (
           PARTITION BY to_address, key_hex ORDER BY block_time, trace_id
       ) AS changed
FROM (SELECT DISTINCT * FROM ${parameter_settings} WHERE to_address IS NOT NULL)
