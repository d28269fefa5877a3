-- Unicode's upper case of ß is SS, which DuckDB does not apply by itself.
WITH statements AS (
  SELECT mmsi, ts, nullif(trim(upper(replace(vessel_name, 'ß', 'SS')), ' @'), '') AS vessel_name,
    nullif(greatest(hull.to_bow + hull.to_stern, 0), 0) AS length_m,
    nullif(greatest(hull.to_port + hull.to_starboard, 0), 0) AS width_m
  FROM static_reports
  WHERE mmsi IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY message_id DESC) = 1
), changes AS (
  SELECT *
  FROM statements
  QUALIFY (vessel_name, length_m, width_m)
    IS DISTINCT FROM lag((vessel_name, length_m, width_m)) OVER (PARTITION BY mmsi ORDER BY ts)
)
SELECT mmsi, ts AS valid_from, lead(ts) OVER (PARTITION BY mmsi ORDER BY ts) AS valid_to, vessel_name, length_m, width_m
FROM changes
