SELECT
    nu_ano_avaliacao,
    co_uf,
    cutoff,
    count(*) AS total_alunos,
    count(*) FILTER (score >= cutoff) AS literate,
    avg((score >= cutoff)::int) * 100 AS literate_percent
FROM (SELECT *, unnest(generate_series(713, 773, 5))::int AS cutoff FROM assessed)
GROUP BY ALL
