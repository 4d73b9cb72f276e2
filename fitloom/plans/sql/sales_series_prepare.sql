WITH latest AS (
    SELECT series_id, (sales_month || '-01')::DATE AS month_start, units
    FROM monthly_sales
    WHERE regexp_full_match(sales_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND sales_month >= '0001'
    QUALIFY row_number() OVER (PARTITION BY series_id, sales_month ORDER BY reported_at DESC) = 1
)
SELECT series_id, month_start, units, ln(units) AS log_units, ln(units) - lag(ln(units)) OVER in_time AS log_diff,
       (ln(units) + lag(ln(units)) OVER in_time) / 2 AS moving_avg
FROM latest
WHERE units > 0
WINDOW in_time AS (PARTITION BY series_id ORDER BY month_start)
