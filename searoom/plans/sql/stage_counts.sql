SELECT 'month' AS stage, count(*) AS n_rows, count(DISTINCT [mmsi]) AS n_vessels
FROM ais_reports
WHERE ts >= TIMESTAMPTZ '2021-12-01 00:00:00+00' AND ts < TIMESTAMPTZ '2022-01-01 00:00:00+00'
UNION ALL SELECT 'valid', count(*), NULL FROM valid_positions
UNION ALL SELECT 'area', count(*), count(DISTINCT mmsi) FROM area_points
UNION ALL SELECT 'moving', count(*), count(DISTINCT mmsi) FROM moving_points
UNION ALL SELECT 'candidates', count(*), NULL FROM ranked_encounters
