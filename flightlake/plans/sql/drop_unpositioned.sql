-- State vectors with a present, non-NaN position.
SELECT * FROM state_vectors
WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude)
