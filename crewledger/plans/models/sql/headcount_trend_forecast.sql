-- uses: accepted_rows
WITH numbered AS (
    SELECT bo_id, actual_headcount, date_diff('month', min(mth_end_dt) OVER (), mth_end_dt) AS x FROM accepted_rows
), series AS (
    SELECT bo_id, x, coalesce(sum(actual_headcount), 0) AS y
    FROM (SELECT bo_id, unnest(generate_series(0, (SELECT max(x) FROM numbered))) AS x
          FROM (SELECT DISTINCT bo_id FROM numbered WHERE bo_id IS NOT NULL))
    LEFT JOIN numbered USING (bo_id, x)
    GROUP BY ALL
), lines AS (
    SELECT bo_id, if(count(*) = 1, 0, regr_slope(y, x)) AS slope, avg(y) + slope * (max(x) - avg(x)) AS latest
    FROM series GROUP BY bo_id
)
SELECT bo_id, strftime((SELECT max(mth_end_dt) FROM accepted_rows) + to_months(ahead), '%Y%m')::INT AS mth_id,
       if(abs(slope) <= 1e-9, 0, slope) AS monthly_trend,
       if(latest + slope * ahead <= 1e-9, 0, latest + slope * ahead) AS forecast
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS ahead FROM lines)
