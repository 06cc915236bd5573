SELECT * FROM type_scores WHERE label IS NOT NULL AND prediction IS NOT NULL
