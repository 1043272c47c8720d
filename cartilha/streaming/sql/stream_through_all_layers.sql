WITH first_receipts AS (
    SELECT * FROM eventos_recebidos
    WHERE in_presenca_lp = 1 AND vl_proficiencia_lp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_evento, dt_evento ORDER BY nu_remessa, id_recebimento
    ) = 1
),
levels AS (
    SELECT
        nivel,
        nu_ano_avaliacao,
        if(nivel <> 'brasil', coalesce(r.co_uf, 0), 0) AS co_uf,
        if(nivel = 'municipio', coalesce(r.co_municipio, 0), 0) AS co_municipio,
        if(nivel = 'municipio', coalesce(r.tp_dependencia, 0), 0) AS tp_dependencia,
        count(*) AS total_alunos,
        round(avg(vl_proficiencia_lp)::text::decimal(38, 20), 2)::double AS media_proficiencia_lp,
        round((sum(in_alfabetizado) / count(in_alfabetizado) * 100)::text::decimal(38, 20), 2)
            ::double AS percentual_alfabetizados
    FROM (SELECT *, unnest(['municipio', 'estado', 'brasil']) AS nivel FROM first_receipts) AS r
    GROUP BY ALL
)
SELECT
    *,
    round((percentual_alfabetizados - lag(percentual_alfabetizados) OVER by_year)
        ::text::decimal(38, 20), 2)::double AS dif_percentual_alfabetizados_pp_yoy
FROM levels
WINDOW by_year AS (
    PARTITION BY nivel, co_uf, co_municipio, tp_dependencia ORDER BY nu_ano_avaliacao
)
