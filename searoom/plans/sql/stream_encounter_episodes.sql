WITH ais_reports AS (SELECT * FROM on_time_reports)
SELECT * FROM ({encounter_episodes})
