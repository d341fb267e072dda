-- uses: sales_by_day
SELECT * FROM sales_by_day WHERE summary_date >= DATE '2025-06-23'
