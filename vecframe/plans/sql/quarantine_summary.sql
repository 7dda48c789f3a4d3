-- Rejected raw lines per table, file and reason, with their share of the lines of the file.
WITH base AS (
  SELECT source, file_name, line,
         list_transform(string_split(regexp_replace(line, ',+$', ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields
  FROM (SELECT 'collision_lines' AS source, file_name, line FROM collision_lines UNION ALL SELECT 'export_lines', file_name, line FROM export_lines)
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
),
p_base AS (
  SELECT line_id, file_name, line,
         list_transform(string_split(regexp_replace(line, ',+$', ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields
  FROM point_lines
),
p_checked AS (
  SELECT *, fields[2:] AS nums,
         list_bool_and(list_transform(fields[2:], lambda x: regexp_full_match(x, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity'))) AS all_num,
         list_transform(fields[2:], lambda x: TRY_CAST(x AS DOUBLE)) AS vals
  FROM p_base
),
p_parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(line, '\s*') THEN 'blank'
      WHEN NOT coalesce(all_num, true) THEN 'bad_number'
      WHEN len(nums) <> 8 THEN 'wrong_length'
      WHEN NOT list_bool_and(list_transform(vals, lambda v: isfinite(v))) THEN 'non_finite'
      
    END AS reason
  FROM p_checked
),
every AS (SELECT source, file_name, reason FROM parsed UNION ALL SELECT 'point_lines', file_name, reason FROM p_parsed),
files AS (SELECT source, file_name, count(*) AS file_lines FROM every GROUP BY ALL)
SELECT source, file_name, reason, count(*) AS rejected, any_value(file_lines) AS file_lines, count(*) / any_value(file_lines) AS share
FROM every JOIN files USING (source, file_name) WHERE reason IS NOT NULL GROUP BY source, file_name, reason
