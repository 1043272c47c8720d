SELECT
    co_uf,
    (row_number() OVER neediest)::int AS posicao,
    nu_ano_avaliacao, id_escola, total_alunos, not_literate,
    sum(not_literate) OVER neediest / sum(not_literate) OVER in_state * 100 AS cumulative_percent
FROM (
    SELECT
        co_uf, nu_ano_avaliacao, id_escola,
        count(*) AS total_alunos,
        count(*) FILTER (flag = 0) AS not_literate
    FROM assessed
    WHERE id_escola IS NOT NULL AND nu_ano_avaliacao = (SELECT max(nu_ano_avaliacao) FROM assessed)
    GROUP BY ALL
)
WINDOW
    in_state AS (PARTITION BY co_uf),
    neediest AS (PARTITION BY co_uf ORDER BY not_literate DESC, id_escola)
QUALIFY 2 * (sum(not_literate) OVER neediest - not_literate) < sum(not_literate) OVER in_state
