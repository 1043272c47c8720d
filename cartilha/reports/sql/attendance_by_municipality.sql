SELECT
    nu_ano_avaliacao,
    co_municipio,
    count(*) AS listed,
    count(*) FILTER (is_assessed) AS assessed,
    count(*) FILTER (in_presenca_lp = 0) AS absent,
    avg(is_assessed::int) * 100 AS assessed_percent,
    avg((is_assessed AND score >= 743)::int) * 100 AS literate_low,
    avg((NOT is_assessed OR score >= 743)::int) * 100 AS literate_high
FROM listed
GROUP BY ALL
