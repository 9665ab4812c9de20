-- uses: monthly_wide
WITH pairs AS (
    SELECT malt_and_malt_products AS x, sugar_and_syrups AS y
    FROM monthly_wide
    WHERE x IS NOT NULL AND y IS NOT NULL
),
centred AS (SELECT *, x - avg(x) OVER () AS dx, y - avg(y) OVER () AS dy FROM pairs),
fit AS (
    SELECT
        count(*) AS n, min(x) AS low, max(x) AS high, avg(x) AS centre, sum(dx * dx) AS spread,
        sum(dx * dy) / spread AS slope,
        avg(y) - slope * centre AS intercept,
        greatest(sum(dy * dy) - slope * sum(dx * dy), 0) / (n - 2) AS variance
    FROM centred
    HAVING n >= 3 AND low < high
)
SELECT
    point_no::INTEGER AS point_no,
    low + point_no * (high - low) / 79 AS malt,
    intercept + slope * malt AS fitted,
    sqrt(variance * (1 / n + (malt - centre) ^ 2 / spread)) AS se_fit,
    intercept,
    slope
FROM (SELECT *, unnest(range(80)) AS point_no FROM fit)
