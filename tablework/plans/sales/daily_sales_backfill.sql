WITH {{daily_sales}}
SELECT * FROM daily_sales WHERE o_orderdate BETWEEN DATE '1995-04-01' AND DATE '1995-06-30'
