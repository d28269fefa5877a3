WITH sources(field_name, spellings) AS (
  VALUES ('ts', ['# Timestamp', 'Timestamp']), ('mmsi', ['MMSI']), ('latitude', ['Latitude']),
    ('longitude', ['Longitude']), ('nav_status', ['Navigational status']), ('sog', ['SOG']), ('cog', ['COG']),
    ('heading', ['Heading']), ('vessel_name', ['Name']), ('ship_type', ['Ship type'])
), written AS (
  UNPIVOT (SELECT file_path, count(*) AS n_lines, count(COLUMNS(* EXCLUDE (file_path))) FROM archive_fields GROUP BY 1)
  ON COLUMNS(* EXCLUDE (file_path, n_lines)) INTO NAME field_name VALUE n_written
), parsed AS (
  UNPIVOT (SELECT file_path, count(COLUMNS(* EXCLUDE (file_path))) FROM archive_reports GROUP BY 1)
  ON COLUMNS(* EXCLUDE (file_path)) INTO NAME field_name VALUE n_parsed
)
SELECT file_path, field_name, list_has_any(string_split(header_line, ','), spellings) AS in_header,
  coalesce(n_lines, 0) AS n_lines, coalesce(n_lines - n_written, 0) AS n_missing,
  coalesce(n_written - n_parsed, 0) AS n_unparsable
FROM ais_files JOIN sources ON file_path LIKE '%.csv'
LEFT JOIN written USING (file_path, field_name)
LEFT JOIN parsed USING (file_path, field_name)
