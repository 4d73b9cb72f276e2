WITH images AS (
    SELECT * FROM digit_images WHERE len(pixels) = 64 AND len([p FOR p IN pixels IF p BETWEEN 0 AND 16]) = 64
)
SELECT image_id, [pixels[2:3], pixels[10:11]] AS block, [pixels[9 * i + 1] FOR i IN range(8)] AS diagonal,
       [[pixels[8 * i + j + 1] FOR i IN range(8)] FOR j IN range(8)] AS transposed,
       [list_sum(pixels[8 * i + 1:8 * i + 8])::INT FOR i IN range(8)] AS row_sums,
       [list_sum([pixels[8 * i + j + 1] FOR i IN range(8)])::INT FOR j IN range(8)] AS column_sums,
       list_sum(pixels)::INT AS total,
       [[(pixels[8 * i + j + 1] + j)::INT FOR j IN range(8)] FOR i IN range(8)] AS plus_vector,
       [list_sum([pixels[8 * i + j + 1] * j FOR j IN range(8)])::INT FOR i IN range(8)] AS times_vector,
       [[list_sum([pixels[8 * i + k + 1] * pixels[8 * j + k + 1] FOR k IN range(8)])::INT FOR j IN range(8)]
        FOR i IN range(8)] AS gram
FROM images
