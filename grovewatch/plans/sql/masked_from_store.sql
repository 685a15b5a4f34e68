SELECT scene_id, date, x, y, b4, b8, probability, shadow, clear FROM {{preprocess_scenes}}
