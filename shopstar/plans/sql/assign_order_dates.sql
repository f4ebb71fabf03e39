SELECT * FROM order_date
