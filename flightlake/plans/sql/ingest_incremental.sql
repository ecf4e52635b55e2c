-- Keep-last history over every accepted snapshot, by (snapshot_id, pos).
WITH parsed AS (
  SELECT s.*, CASE WHEN json_valid(payload) THEN json_type(payload) END AS jt FROM snapshots s
),
arr AS (SELECT *, CASE WHEN jt = 'ARRAY' THEN from_json(payload, '["JSON"]') END AS elems FROM parsed),
classified AS (
  SELECT *,
    CASE WHEN jt = 'NULL' THEN NULL
         WHEN jt IS NULL OR jt <> 'ARRAY' OR NOT coalesce(list_bool_and(list_transform(elems, lambda e: json_type(e) = 'ARRAY')), true) THEN 'malformed'
         WHEN len(list_filter(elems, lambda e: json_array_length(e) <> 17)) > 0 THEN 'bad_length' END AS reason,
    CAST(len(list_filter(elems, lambda e: json_array_length(e) <> 17)) AS INTEGER) AS bad
  FROM arr
),
exploded AS (
  SELECT snapshot_id, lamin, lamax, lomin, lomax, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS v
  FROM classified WHERE reason IS NULL AND jt = 'ARRAY'
),
vectors AS (
  SELECT snapshot_id, lamin, lamax, lomin, lomax, pos,
    v->>0 AS icao24, v->>1 AS callsign, v->>2 AS origin_country,
    TRY_CAST(v->>3 AS BIGINT) AS time_position, TRY_CAST(v->>4 AS BIGINT) AS last_contact,
    TRY_CAST(v->>5 AS DOUBLE) AS longitude, TRY_CAST(v->>6 AS DOUBLE) AS latitude, TRY_CAST(v->>7 AS DOUBLE) AS baro_altitude,
    TRY_CAST(v->>8 AS BOOLEAN) AS on_ground, TRY_CAST(v->>9 AS DOUBLE) AS velocity, TRY_CAST(v->>10 AS DOUBLE) AS true_track,
    TRY_CAST(v->>11 AS DOUBLE) AS vertical_rate, from_json(v->12, '["INTEGER"]') AS sensors,
    TRY_CAST(v->>13 AS DOUBLE) AS geo_altitude, v->>14 AS squawk, TRY_CAST(v->>15 AS BOOLEAN) AS spi,
    TRY_CAST(v->>16 AS INTEGER) AS position_source
  FROM exploded
),
codes AS (SELECT DISTINCT airline_id AS code FROM airline_list WHERE airline_id IS NOT NULL AND airline_id <> ''),
last AS (
  SELECT * FROM vectors
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND icao24 IS NOT NULL AND last_contact IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY snapshot_id DESC, pos DESC) = 1
)
SELECT icao24 AS icao, callsign, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity,
  true_track, vertical_rate, geo_altitude, CASE WHEN callsign IS NULL OR callsign = '' THEN NULL
       WHEN substring(callsign, 1, 3) IN (SELECT code FROM codes) THEN substring(callsign, 1, 3)
       WHEN substring(callsign, 1, 2) IN (SELECT code FROM codes) THEN substring(callsign, 1, 2) END AS airline,
  DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS contact_date
FROM last
