SELECT
    nu_ano_avaliacao,
    co_uf,
    count(*) AS total_alunos,
    count(*) FILTER (flag = (score >= 743)::int) AS agreeing,
    count(*) FILTER (flag = 1 AND score < 743) AS wrongly_literate,
    count(*) FILTER (flag = 0 AND score >= 743) AS wrongly_not_literate,
    count(*) FILTER (flag IS NULL OR flag NOT IN (0, 1)) AS unflagged
FROM assessed
GROUP BY ALL
