WITH spans AS (
  SELECT mmsi, segment_start, max(ts) AS segment_end, segment_no, count(*) AS n_fixes,
    sum(if(opens, 0, km)) AS distance_km,
    arg_min(latitude, ts) AS lat1, arg_min(longitude, ts) AS lon1,
    arg_max(latitude, ts) AS lat2, arg_max(longitude, ts) AS lon2
  FROM segmented_fixes
  GROUP BY ALL
)
SELECT * EXCLUDE (lat1, lon1, lat2, lon2), great_circle_km(lat1, lon1, lat2, lon2) AS direct_km FROM spans
