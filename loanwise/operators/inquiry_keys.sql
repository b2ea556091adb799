-- Service-30 inquiries keyed by the scalar ssn of their request body.
SELECT inquiry_id,
       regexp_replace(response_detail, '\{ADDRESS\}', '', 'gi') AS inquiry_response,
       CASE WHEN json_valid(request_json)
             AND json_type(request_json, '$.DynamicRequestObject.ssn') NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN rtrim(json_extract_string(request_json, '$.DynamicRequestObject.ssn'), ' ') END AS ssn_key
FROM inquiries
WHERE service_id = 30
