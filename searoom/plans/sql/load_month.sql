SELECT * EXCLUDE (line_id, file_path)
FROM archive_reports
WHERE ts >= TIMESTAMPTZ '2021-12-01 00:00:00+00' AND ts < TIMESTAMPTZ '2022-01-01 00:00:00+00'
