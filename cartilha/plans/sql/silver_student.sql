SELECT * FROM silver_aluno
