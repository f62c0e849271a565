SELECT * FROM so_header WHERE order_date = DATE '2026-04-02'
