-- Rows of measurements chosen by the md5 sample with seed 42 and max_rows 50000, all columns kept.
SELECT * EXCLUDE (n_rows, sample_rank) FROM (
  SELECT *, count(*) OVER () AS n_rows,
         row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS sample_rank
  FROM measurements
) WHERE n_rows <= 50000 OR sample_rank <= 50000
