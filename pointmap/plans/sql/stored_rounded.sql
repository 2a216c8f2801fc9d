-- Stored coordinates rounded half to even to one decimal.
SELECT cache_key, point_index,
       round_even(x * 10, 0) / 10 + 0.0 AS x, round_even(y * 10, 0) / 10 + 0.0 AS y,
       round_even(z * 10, 0) / 10 + 0.0 AS z, label
FROM cached_points
