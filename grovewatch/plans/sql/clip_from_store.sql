SELECT * FROM {{clip_to_zone}}
