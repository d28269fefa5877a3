-- Unicode's upper case of ß is SS, which DuckDB does not apply by itself.
WITH cleaned AS (
  SELECT mmsi, ts, nullif(trim(upper(replace(vessel_name, 'ß', 'SS')), ' @'), '') AS name,
    nullif(nullif(trim(lower(ship_type), ' '), ''), 'undefined') AS kind
  FROM valid_positions
), counted AS (
  SELECT *, count(name) OVER (PARTITION BY mmsi, name) AS name_votes,
    count(kind) OVER (PARTITION BY mmsi, kind) AS kind_votes
  FROM cleaned
)
SELECT mmsi, coalesce(first(name ORDER BY name_votes DESC, name), 'UNKNOWN') AS vessel_name,
  count(DISTINCT name) AS n_names, coalesce(first(kind ORDER BY kind_votes DESC, kind), 'unknown') AS vessel_type,
  count(*) AS n_reports, min(ts) AS first_ts, max(ts) AS last_ts
FROM counted
GROUP BY mmsi
