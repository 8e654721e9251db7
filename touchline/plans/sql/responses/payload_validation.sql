WITH bodies AS (
    SELECT 'match' AS source, payload_id, body, 'matches' AS field FROM match_payloads
    UNION ALL
    SELECT 'fixture', payload_id, body, 'response' FROM fixture_payloads
), documents AS (
    SELECT *, try_cast(body AS JSON) AS document,
           if(json_type(document, field) = 'ARRAY', json_array_length(document, field), NULL)::INT AS elements
    FROM bodies
)
SELECT source, payload_id,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN (document ->> 'errorCode') IS NOT NULL OR json_array_length(document, 'errors') > 0 THEN 'refused'
            WHEN elements IS NULL THEN 'no_array'
            WHEN source = 'fixture' AND (document ->> 'results')::INT IS DISTINCT FROM elements THEN 'count_mismatch'
            WHEN elements = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       elements
FROM documents
