SELECT * FROM sale_records WHERE revenue > 0
