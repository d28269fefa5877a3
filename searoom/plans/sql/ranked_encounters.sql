SELECT place::INT AS candidate_id, * EXCLUDE (place) FROM encounter_ranking WHERE place <= 100
