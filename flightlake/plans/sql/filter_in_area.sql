-- Vectors inside the default 200 km box, edges included.
SELECT * FROM state_vectors
WHERE latitude BETWEEN 37.152942091 AND 40.750946798 AND longitude BETWEEN -79.761368682 AND -75.134742429
  AND NOT isnan(latitude) AND NOT isnan(longitude)
