-- uses: sales_by_day
WITH calendar AS (
    SELECT unnest(generate_series(min(summary_date), max(summary_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM sales_by_day
), earlier AS (
    SELECT *, sales_date - summary_date AS ago FROM calendar JOIN sales_by_day ON summary_date <= sales_date
)
SELECT sales_date, sum(if(ago = 0, total_orders, 0))::BIGINT AS total_orders,
    sum(if(ago = 0, total_revenue, 0))::DECIMAL(24, 2) AS revenue,
    sum(if(ago < 7, total_revenue, 0))::DECIMAL(24, 2) AS revenue_7d,
    sum(if(ago < day(sales_date), total_revenue, 0))::DECIMAL(24, 2) AS revenue_month_to_date,
    sum(if(ago = 364, total_revenue, 0))::DECIMAL(24, 2) AS revenue_year_before
FROM earlier GROUP BY sales_date
