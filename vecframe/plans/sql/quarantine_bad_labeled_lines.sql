-- Every rejected raw labeled line with the first reason that applies.
WITH base AS (
  SELECT line_id, file_name, line,
         list_transform(string_split(regexp_replace(line, ',+$', ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields
  FROM collision_lines
),
checked AS (
  SELECT *, fields AS nums,
         list_bool_and(list_transform(fields, lambda x: regexp_full_match(x, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity'))) AS all_num,
         list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)) AS vals
  FROM base
),
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(line, '\s*') THEN 'blank'
      WHEN NOT coalesce(all_num, true) THEN 'bad_number'
      WHEN len(nums) <> 19 THEN 'wrong_length'
      WHEN NOT list_bool_and(list_transform(vals, lambda v: isfinite(v))) THEN 'non_finite'
      WHEN TRY_CAST(trunc(vals[1]) AS INTEGER) IS NULL THEN 'bad_number'
    END AS reason
  FROM checked
)
SELECT line_id, file_name, reason FROM parsed WHERE reason IS NOT NULL
