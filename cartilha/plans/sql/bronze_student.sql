SELECT * FROM bronze_aluno
