WITH latest AS (
    SELECT series_id, (sales_month || '-01')::DATE AS month_start, units
    FROM monthly_sales
    WHERE regexp_full_match(sales_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND sales_month >= '0001'
    QUALIFY row_number() OVER (PARTITION BY series_id, sales_month ORDER BY reported_at DESC) = 1
), trends AS (
    SELECT a.series_id, a.month_start, a.units, month(a.month_start) AS month_no,
           CASE WHEN count(b.units) = 13
                THEN sum(b.units / CASE abs(date_diff('month', a.month_start, b.month_start)) WHEN 6 THEN 24 ELSE 12 END)
           END AS trend
    FROM latest a JOIN latest b ON a.series_id = b.series_id
    WHERE a.units IS NOT NULL AND abs(date_diff('month', a.month_start, b.month_start)) <= 6
    GROUP BY a.series_id, a.month_start, a.units
), seasons AS (
    SELECT series_id, month_no,
           CASE WHEN count(avg(units - trend)) OVER series = 12
                THEN avg(units - trend) - avg(avg(units - trend)) OVER series END AS seasonal
    FROM trends GROUP BY series_id, month_no
    WINDOW series AS (PARTITION BY series_id)
), parts AS (SELECT *, units - trend - seasonal AS residual FROM trends JOIN seasons USING (series_id, month_no))
SELECT series_id, month_start, units, CASE WHEN abs(trend) < 1e-6 THEN 0 ELSE trend END AS trend,
       CASE WHEN abs(seasonal) < 1e-6 THEN 0 ELSE seasonal END AS seasonal,
       CASE WHEN abs(residual) < 1e-6 THEN 0 ELSE residual END AS residual
FROM parts
