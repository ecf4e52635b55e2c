-- Three-character airline codes extending a two-character code.
WITH a AS (
  SELECT airline_id AS id, airline_name AS name FROM airline_list
  QUALIFY row_number() OVER (PARTITION BY airline_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT t.id AS code3, t.name AS name3, w.id AS code2, w.name AS name2
FROM a t JOIN a w ON length(t.id) = 3 AND length(w.id) = 2 AND substring(t.id, 1, 2) = w.id
