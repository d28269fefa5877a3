SELECT file_path,
  CASE WHEN ts IS NULL THEN 'bad_time' WHEN mmsi IS NULL THEN 'bad_mmsi'
    WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN 'loaded'
    ELSE 'bad_position' END AS outcome,
  count(*) AS n_lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM archive_reports
GROUP BY ALL
