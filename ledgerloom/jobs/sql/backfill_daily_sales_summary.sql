-- uses: sales_by_day
-- leaves out: id
SELECT *, TIMESTAMPTZ '2025-06-30 12:00:00+00' AS generated_at FROM sales_by_day
