-- One row per airport id as untrimmed text, the last line winning.
SELECT airport_id AS id, airport_name AS name, latitude, longitude FROM airport_list
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY file_name DESC, line_no DESC) = 1
