-- The text of the ten report columns in every line of a CSV file that is not blank; null where it is empty.
WITH cut AS (
  SELECT line_id, file_path, string_split(header_line, ',') AS names,
    list_transform(
      regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
      lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
  FROM ais_lines JOIN ais_files USING (file_id)
  WHERE file_path LIKE '%.csv' AND trim(line_text) != ''
)
SELECT line_id, file_path,
  coalesce(fields[list_position(names, '# Timestamp')], fields[list_position(names, 'Timestamp')]) AS ts,
  fields[list_position(names, 'MMSI')] AS mmsi,
  fields[list_position(names, 'Latitude')] AS latitude,
  fields[list_position(names, 'Longitude')] AS longitude,
  fields[list_position(names, 'Navigational status')] AS nav_status,
  fields[list_position(names, 'SOG')] AS sog,
  fields[list_position(names, 'COG')] AS cog,
  fields[list_position(names, 'Heading')] AS heading,
  fields[list_position(names, 'Name')] AS vessel_name,
  fields[list_position(names, 'Ship type')] AS ship_type
FROM cut
