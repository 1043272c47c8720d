-- The layers, as the common start of every other definition.
-- A published figure is rounded from its shortest decimal text, hence the casts through text.
WITH bronze_aluno AS (
    SELECT * EXCLUDE (lote), lote, 'BigQuery' AS origem, now() AS dt_ingestao
    FROM (
        SELECT *, 24 AS lote FROM df_aluno_24
        UNION ALL BY NAME
        SELECT *, 25 AS lote FROM df_aluno_25
    )
),
bronze_municipio AS (
    SELECT * EXCLUDE (lote), lote, 'BigQuery' AS origem, now() AS dt_ingestao
    FROM (
        SELECT *, 24 AS lote FROM df_municipio_24
        UNION ALL BY NAME
        SELECT *, 25 AS lote FROM df_municipio_25
    )
),
bronze_estado AS (
    SELECT * EXCLUDE (lote), lote, 'BigQuery' AS origem, now() AS dt_ingestao
    FROM (
        SELECT *, 24 AS lote FROM df_estado_24
        UNION ALL BY NAME
        SELECT *, 25 AS lote FROM df_estado_25
    )
),
bronze_item AS (
    SELECT * EXCLUDE (lote), lote, 'BigQuery' AS origem, now() AS dt_ingestao
    FROM (
        SELECT *, 24 AS lote FROM df_item_24
        UNION ALL BY NAME
        SELECT *, 25 AS lote FROM df_item_25
    )
),
silver_aluno AS (
    SELECT * REPLACE (
        trim(ds_turno, ' ') AS ds_turno,
        trim(tx_observacao, ' ') AS tx_observacao,
        trim(tx_resposta_lp, ' ') AS tx_resposta_lp
    )
    FROM (SELECT DISTINCT * FROM bronze_aluno)
    WHERE in_presenca_lp = 1 AND vl_proficiencia_lp IS NOT NULL
),
silver_municipio AS (
    SELECT * REPLACE (trim(no_municipio, ' ') AS no_municipio)
    FROM (SELECT DISTINCT * FROM bronze_municipio)
),
silver_estado AS (
    SELECT * REPLACE (trim(sg_uf, ' ') AS sg_uf, trim(no_uf, ' ') AS no_uf)
    FROM (SELECT DISTINCT * FROM bronze_estado)
),
silver_item AS (
    SELECT * REPLACE (
        trim(tx_gabarito, ' ') AS tx_gabarito,
        trim(tx_enunciado, ' ') AS tx_enunciado,
        trim(ds_habilidade, ' ') AS ds_habilidade
    )
    FROM (SELECT DISTINCT * FROM bronze_item)
),
listed AS (
    SELECT
        * REPLACE (
            coalesce(co_uf, 0) AS co_uf,
            coalesce(co_municipio, 0) AS co_municipio,
            coalesce(tp_dependencia, 0) AS tp_dependencia,
            coalesce(tp_localizacao, 0) AS tp_localizacao
        ),
        vl_proficiencia_lp AS score,
        in_alfabetizado AS flag,
        coalesce(in_presenca_lp = 1 AND vl_proficiencia_lp IS NOT NULL, false) AS is_assessed
    FROM (SELECT DISTINCT * FROM bronze_aluno)
),
assessed AS (
    SELECT * FROM listed WHERE is_assessed
),
feed AS (
    SELECT
        * EXCLUDE (sg_uf, no_municipio) REPLACE (
            coalesce(co_uf, 0) AS co_uf,
            coalesce(co_municipio, 0) AS co_municipio,
            coalesce(tp_dependencia, 0) AS tp_dependencia
        ),
        vl_proficiencia_lp AS score,
        in_alfabetizado AS flag,
        coalesce(in_presenca_lp = 1 AND vl_proficiencia_lp IS NOT NULL, false) AS is_assessed
    FROM eventos_streaming_origem
),
valid_events AS (
    SELECT DISTINCT * FROM feed WHERE is_assessed
),
state_names AS (
    SELECT co_uf, min(nullif(sg_uf, '')) AS sg_uf
    FROM silver_estado
    WHERE co_uf <> 0
    GROUP BY co_uf
),
municipality_names AS (
    SELECT co_municipio, min(nullif(no_municipio, '')) AS no_municipio
    FROM silver_municipio
    WHERE co_municipio <> 0
    GROUP BY co_municipio
),
-- Listed students and events, with the names and labels of the Gold layer.
labelled AS (
    SELECT
        * EXCLUDE (sg_uf, no_municipio),
        coalesce(sg_uf, 'Não Informado') AS sg_uf,
        coalesce(no_municipio, 'Não Informado') AS no_municipio,
        CASE flag WHEN 1 THEN 'Alfabetizado' ELSE 'Não Alfabetizado' END AS status_alfabetizacao,
        CASE in_presenca_lp
            WHEN 1 THEN 'Presente'
            WHEN 0 THEN 'Ausente'
            ELSE 'Não Informado'
        END AS status_presenca_lp,
        CASE tp_dependencia
            WHEN 1 THEN '1 - Federal'
            WHEN 2 THEN '2 - Estadual'
            WHEN 3 THEN '3 - Municipal'
            WHEN 4 THEN '4 - Privada'
            ELSE 'Não Informado'
        END AS tp_dependencia_desc
    FROM (SELECT * FROM listed UNION ALL BY NAME SELECT * FROM feed)
    LEFT JOIN state_names USING (co_uf)
    LEFT JOIN municipality_names USING (co_municipio)
),
gold_aluno AS (
    SELECT * FROM labelled WHERE id_evento IS NULL AND is_assessed
),
-- The published measures per year at every grain. Codes that a grain lacks are null.
yearly AS (
    SELECT
        grain,
        nu_ano_avaliacao,
        if(grain IN ('state', 'network', 'municipality'), g.co_uf, NULL) AS co_uf,
        if(grain IN ('state', 'municipality'), g.sg_uf, NULL) AS sg_uf,
        if(grain = 'municipality', g.co_municipio, NULL) AS co_municipio,
        if(grain = 'municipality', g.no_municipio, NULL) AS no_municipio,
        if(grain IN ('network', 'municipality'), g.tp_dependencia, NULL) AS tp_dependencia,
        if(grain = 'school', g.id_escola, NULL) AS id_escola,
        count(*) AS total_alunos,
        round(avg(score)::text::decimal(38, 20), 2)::double AS media_proficiencia_lp,
        round((sum(flag) / count(flag) * 100)::text::decimal(38, 20), 2)::double
            AS percentual_alfabetizados,
        round((count(*) FILTER (flag = 0) / count(*) * 100)::text::decimal(38, 20), 2)::double
            AS percentual_nao_alfabetizados
    FROM (
        SELECT *, unnest(['nation', 'state', 'network', 'municipality', 'school']) AS grain
        FROM gold_aluno
    ) AS g
    GROUP BY ALL
),
yearly_with_changes AS (
    SELECT
        *,
        round((media_proficiencia_lp - media_proficiencia_lp_ano_anterior)
            ::text::decimal(38, 20), 2)::double AS dif_media_proficiencia_lp_yoy,
        round((percentual_alfabetizados - percentual_alfabetizados_ano_anterior)
            ::text::decimal(38, 20), 2)::double AS dif_percentual_alfabetizados_pp_yoy,
        round((percentual_nao_alfabetizados - percentual_nao_alfabetizados_ano_anterior)
            ::text::decimal(38, 20), 2)::double AS dif_percentual_nao_alfabetizados_pp_yoy,
        round(((total_alunos - total_alunos_ano_anterior) / total_alunos_ano_anterior * 100)
            ::text::decimal(38, 20), 2)::double AS var_percentual_total_alunos_yoy
    FROM (
        SELECT *, lag(COLUMNS('^((total|media|percentual)_.*)')) OVER series AS '\1_ano_anterior'
        FROM yearly
        WINDOW series AS (
            PARTITION BY grain, co_uf, co_municipio, tp_dependencia, id_escola
            ORDER BY nu_ano_avaliacao
        )
    )
)
