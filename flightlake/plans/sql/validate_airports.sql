-- Airports whose coordinates are missing or out of range.
WITH apt AS (
  SELECT airport_id, airport_name,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude
  FROM airport_list
  QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM (
  SELECT airport_id, latitude, longitude,
    CASE WHEN latitude IS NULL OR latitude < -90 OR latitude > 90 THEN 'bad_latitude'
         WHEN longitude IS NULL OR longitude < -180 OR longitude > 180 THEN 'bad_longitude' END AS reason
  FROM apt
) WHERE reason IS NOT NULL
