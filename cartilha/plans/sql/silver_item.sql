SELECT * FROM silver_item
