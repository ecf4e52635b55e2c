-- One row per airport id with numeric coordinates (blanks ignored, non-numbers NULL), the last line winning.
SELECT airport_id AS id, airport_name AS name,
  CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude
FROM airport_list
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY file_name DESC, line_no DESC) = 1
