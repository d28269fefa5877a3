SELECT d.* EXCLUDE (prev_ts, next_ts)
FROM track_diagnostics d JOIN cleaning_verdicts v USING (mmsi, ts, latitude, longitude)
WHERE v.kept
