SELECT scene_id, date, x, y, b4, b8 FROM pixels
WHERE date >= DATE '2024-04-01' AND date < DATE '2024-10-01'
