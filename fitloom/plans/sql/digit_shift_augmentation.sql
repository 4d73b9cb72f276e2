WITH images AS (
    SELECT * FROM digit_images WHERE len(pixels) = 64 AND len([p FOR p IN pixels IF p BETWEEN 0 AND 16]) = 64
), cells AS (
    SELECT image_id, digit, direction, place,
           CASE WHEN place // 8 - down BETWEEN 0 AND 7 AND place % 8 - across BETWEEN 0 AND 7
                THEN pixels[place - 8 * down - across + 1] ELSE 0 END AS pixel
    FROM images, range(64) AS places(place),
         (VALUES ('none', 0, 0), ('up', -1, 0), ('down', 1, 0), ('left', 0, -1), ('right', 0, 1))
             AS moves(direction, down, across)
), extremes AS (SELECT place, min(pixel) AS low, max(pixel) AS high FROM cells GROUP BY place)
SELECT image_id, direction, list(pixel ORDER BY place) AS pixels,
       list((pixel - low) / (high + 1e-4) ORDER BY place) AS scaled, digit,
       CASE WHEN digit BETWEEN 0 AND 9 THEN [(i = digit)::INT FOR i IN range(10)] END AS one_hot
FROM cells JOIN extremes USING (place)
GROUP BY image_id, direction, digit
