WITH slots AS (
    SELECT *
    FROM (
        SELECT DISTINCT
            nu_ano_avaliacao, co_caderno_lp, nu_posicao, co_item, upper(tx_gabarito) AS answer
        FROM silver_item
        WHERE lote = 25 AND nu_posicao >= 1 AND answer IN ('A', 'B', 'C', 'D')
    )
    QUALIFY count(*) OVER (PARTITION BY nu_ano_avaliacao, co_caderno_lp, nu_posicao) = 1
),
meetings AS (
    SELECT
        nu_ano_avaliacao,
        co_item,
        coalesce(co_uf, 0) AS co_uf,
        upper(tx_resposta_lp[nu_posicao]) = answer AS is_hit
    FROM silver_aluno
    JOIN slots USING (nu_ano_avaliacao, co_caderno_lp)
    WHERE lote = 25 AND length(tx_resposta_lp) >= nu_posicao
)
SELECT
    nu_ano_avaliacao,
    co_item,
    co_uf,
    count(*) AS responses,
    count(*) FILTER (is_hit) AS hits,
    avg(is_hit::int) * 100 AS hit_percent
FROM meetings
GROUP BY ALL
