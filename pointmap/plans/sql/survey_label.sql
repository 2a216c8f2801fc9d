-- The species label carried with every survey row.
SELECT row_id, species AS label_text, CAST(NULL AS DOUBLE) AS label_num FROM measurements
