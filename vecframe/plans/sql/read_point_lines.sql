-- Name and 8 features of every valid raw point line.
WITH base AS (
  SELECT line_id, file_name, line,
         list_transform(string_split(regexp_replace(line, ',+$', ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields
  FROM point_lines
),
checked AS (
  SELECT *, fields[2:] AS nums,
         list_bool_and(list_transform(fields[2:], lambda x: regexp_full_match(x, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity'))) AS all_num,
         list_transform(fields[2:], lambda x: TRY_CAST(x AS DOUBLE)) AS vals
  FROM base
),
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(line, '\s*') THEN 'blank'
      WHEN NOT coalesce(all_num, true) THEN 'bad_number'
      WHEN len(nums) <> 8 THEN 'wrong_length'
      WHEN NOT list_bool_and(list_transform(vals, lambda v: isfinite(v))) THEN 'non_finite'
      
    END AS reason
  FROM checked
)
SELECT line_id, fields[1] AS tag, vals AS features FROM parsed WHERE reason IS NULL
