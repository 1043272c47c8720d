SELECT * FROM bronze_item
