-- The rows of a table named shown, with its column value in every display form, without the sign.
SELECT * EXCLUDE (size), if(value < 0, '-', '') AS minus,
    format('{:,}', round(size)::BIGINT) AS whole,
    round(size, 1)::VARCHAR AS tenths,
    '$' || CASE WHEN size >= 1000000 THEN round(size * 0.000001, 2) || 'M'
        WHEN size >= 10000 THEN round(size * 0.001) || 'K'
        WHEN size >= 1000 THEN round(size * 0.001, 1) || 'K' ELSE whole END AS money,
    '$' || CASE WHEN size >= 1000000 THEN round(size * 0.000001, 1) || 'M'
        WHEN size >= 1000 THEN round(size * 0.001) || 'K' ELSE whole END AS axis
FROM (SELECT *, abs(value)::DECIMAL(28, 8) AS size FROM shown)
