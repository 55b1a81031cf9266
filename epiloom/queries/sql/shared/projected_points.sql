-- The including statement's `points`, with x and y taken from degrees to EPSG:32718 by Krüger's series.
WITH on_sphere AS (
    SELECT *, 0.9996::DOUBLE * 6367449.145823415 AS radius, 0.0818191908426215::DOUBLE AS e,
        [8.377318206244698e-4, 7.608527773572307e-7, 1.197645503329453e-9, 2.429170607201359e-12, 5.7117577e-15]
            AS alpha,
        sinh(atanh(sin(radians(y))) - e * atanh(e * sin(radians(y)))) AS t,
        atanh(sin(radians(x + 75)) / sqrt(1 + t * t)) AS eta,
        atan2(t, cos(radians(x + 75))) AS xi
    FROM points
)
SELECT * EXCLUDE (x, y, radius, e, alpha, t, eta, xi),
    500000 + radius * (eta + list_sum([a * cos(2 * j * xi) * sinh(2 * j * eta) FOR a, j IN alpha])) AS x,
    10000000 + radius * (xi + list_sum([a * sin(2 * j * xi) * cosh(2 * j * eta) FOR a, j IN alpha])) AS y
FROM on_sphere
