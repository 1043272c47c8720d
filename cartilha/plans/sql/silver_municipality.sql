SELECT * FROM silver_municipio
