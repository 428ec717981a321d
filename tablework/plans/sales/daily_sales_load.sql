WITH {{daily_sales}}
SELECT * FROM daily_sales WHERE o_orderdate = DATE '1995-06-19'
