-- Raw vectors around every valid site, replayed from the latest capture of exactly its box.
WITH ok AS (
  SELECT *, latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
            AND radius_km IS NOT NULL AND NOT isnan(radius_km) AS finite_in,
         latitude * pi() / 180.0 AS phi, longitude * pi() / 180.0 AS lam, 1000.0::DOUBLE * radius_km AS d
  FROM sites
),
rad AS (
  SELECT *, sqrt(((6378137.0::DOUBLE * 6378137.0::DOUBLE * cos(phi)) * (6378137.0::DOUBLE * 6378137.0::DOUBLE * cos(phi))
                 + (6356752.3::DOUBLE * 6356752.3::DOUBLE * sin(phi)) * (6356752.3::DOUBLE * 6356752.3::DOUBLE * sin(phi)))
               / ((6378137.0::DOUBLE * cos(phi)) * (6378137.0::DOUBLE * cos(phi)) + (6356752.3::DOUBLE * sin(phi)) * (6356752.3::DOUBLE * sin(phi)))) AS r
  FROM ok
),
box AS (
  SELECT site_id, latitude, longitude, radius_km,
    CASE WHEN finite_in THEN (phi - d / r) * 180.0 / pi() END AS lat1,
    CASE WHEN finite_in THEN (phi + d / r) * 180.0 / pi() END AS lat2,
    CASE WHEN finite_in THEN (lam - d / (r * cos(phi))) * 180.0 / pi() END AS lon1,
    CASE WHEN finite_in THEN (lam + d / (r * cos(phi))) * 180.0 / pi() END AS lon2
  FROM rad
),
checked AS (
  SELECT *,
    CASE WHEN lat1 IS NULL OR isnan(lat1) OR lat1 < -90 OR lat1 > 90 THEN 'corner1_latitude'
         WHEN lon1 IS NULL OR isnan(lon1) OR lon1 < -180 OR lon1 > 180 THEN 'corner1_longitude'
         WHEN lat2 IS NULL OR isnan(lat2) OR lat2 < -90 OR lat2 > 90 THEN 'corner2_latitude'
         WHEN lon2 IS NULL OR isnan(lon2) OR lon2 < -180 OR lon2 > 180 THEN 'corner2_longitude' END AS error,
    least(lat1, lat2) AS lat_min, greatest(lat1, lat2) AS lat_max, least(lon1, lon2) AS lon_min, greatest(lon1, lon2) AS lon_max
  FROM box
),
areas AS (SELECT site_id, lat_min, lat_max, lon_min, lon_max FROM checked WHERE error IS NULL),
keys AS (
  SELECT site_id, round(lat_min, 9) AS lamin, round(lat_max, 9) AS lamax, round(lon_min, 9) AS lomin, round(lon_max, 9) AS lomax
  FROM areas
),
latest AS (
  SELECT round(lamin, 9) AS lamin, round(lamax, 9) AS lamax, round(lomin, 9) AS lomin, round(lomax, 9) AS lomax,
    max(snapshot_id) AS snapshot_id
  FROM snapshots
  GROUP BY ALL
),
resolved AS (
  SELECT k.site_id, k.lamin, k.lamax, k.lomin, k.lomax, l.snapshot_id IS NOT NULL AS hit, l.snapshot_id
  FROM keys k LEFT JOIN latest l
    ON k.lamin = l.lamin AND k.lamax = l.lamax AND k.lomin = l.lomin AND k.lomax = l.lomax
),
parsed AS (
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
)
SELECT r.site_id, v.snapshot_id, v.pos, v.icao24, v.callsign, v.origin_country, v.time_position, v.last_contact, v.longitude, v.latitude, v.baro_altitude, v.on_ground, v.velocity, v.true_track, v.vertical_rate, v.sensors, v.geo_altitude, v.squawk, v.spi, v.position_source
FROM resolved r JOIN vectors v ON v.snapshot_id = r.snapshot_id
WHERE r.hit
