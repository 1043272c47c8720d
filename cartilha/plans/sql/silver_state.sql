SELECT * FROM silver_estado
