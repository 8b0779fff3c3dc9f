SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'bad_utf8' END AS reason
FROM broker_records
WHERE value IS NULL OR try(decode(value)) IS NULL
