SELECT (row_number() OVER (ORDER BY dt_evento DESC, id_evento))::int AS posicao, *
FROM eventos_streaming_origem
QUALIFY posicao <= 30
