-- Every snapshot landed once with its bounds rounded to 9 decimals.
SELECT snapshot_id, fetched_at, round(lamin, 9) AS lamin, round(lamax, 9) AS lamax, round(lomin, 9) AS lomin,
  round(lomax, 9) AS lomax, payload
FROM snapshots
