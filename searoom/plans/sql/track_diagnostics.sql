WITH distinct_points AS (
  SELECT * EXCLUDE (distance_to_center_km)
  FROM area_points
  QUALIFY row_number() OVER (
    PARTITION BY mmsi, ts, latitude, longitude ORDER BY sog, nav_status, vessel_name, cog, heading, ship_type) = 1
), linked AS (
  SELECT *, lag(ts) OVER track AS prev_ts, lead(ts) OVER track AS next_ts,
    lag(latitude) OVER track AS prev_lat, lag(longitude) OVER track AS prev_lon
  FROM distinct_points
  WINDOW track AS (PARTITION BY mmsi ORDER BY ts, latitude, longitude)
)
SELECT * EXCLUDE (prev_lat, prev_lon),
  (epoch(ts) - epoch(prev_ts))::BIGINT AS dt_prev,
  great_circle_km(prev_lat, prev_lon, latitude, longitude) AS step_km,
  CASE WHEN dt_prev > 0 THEN step_km / (dt_prev / 3600) / 1.852 END AS implied_sog
FROM linked
