-- uses: sales_by_day
SELECT * FROM sales_by_day
