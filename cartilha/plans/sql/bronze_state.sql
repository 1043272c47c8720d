SELECT * FROM bronze_estado
