SELECT *, now() AS dt_ingestao, 'simulacao_streaming' AS origem
FROM eventos_streaming_origem
