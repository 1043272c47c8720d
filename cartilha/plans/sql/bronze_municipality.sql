SELECT * FROM bronze_municipio
