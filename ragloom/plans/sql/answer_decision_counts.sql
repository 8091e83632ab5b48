-- Parsed answers per UTC month of receipt and leading compliance decision.
WITH r AS (
  SELECT response_id, request_id, body, received_at,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM answer_responses
),
shapes AS (
  SELECT *,
         json_type(j, '$.choices') = 'ARRAY' AND json_array_length(j, '$.choices') > 0 AS has_choices,
         json_type(j, '$.predictions') = 'ARRAY' AND json_array_length(j, '$.predictions') > 0 AS has_predictions,
         json_extract(j, '$.choices[0].message.content') AS content,
         json_extract(j, '$.predictions[0]') AS first_prediction
  FROM r
),
texts AS (
  SELECT *,
         CASE
           WHEN coalesce(has_choices, false) THEN
             CASE WHEN json_type(content) = 'VARCHAR' THEN json_extract_string(content, '$')
                  WHEN json_type(content) = 'ARRAY' THEN
                    coalesce(array_to_string(list_filter(list_transform(
                      list_filter(CAST(content AS JSON[]), lambda p: json_extract_string(p, '$.type') = 'text'),
                      lambda p: json_extract_string(p, '$.text')), lambda t: t IS NOT NULL), ''), '')
             END
           WHEN coalesce(has_predictions, false) THEN
             CASE WHEN json_type(first_prediction) = 'VARCHAR' THEN json_extract_string(first_prediction, '$')
                  WHEN json_type(first_prediction) = 'OBJECT' THEN coalesce(
                    CASE WHEN json_type(first_prediction, '$.content') = 'VARCHAR'
                         THEN nullif(json_extract_string(first_prediction, '$.content'), '') END,
                    CASE WHEN json_type(first_prediction, '$.text') = 'VARCHAR'
                         THEN nullif(json_extract_string(first_prediction, '$.text'), '') END,
                    CASE WHEN json_type(first_prediction, '$.generated_text') = 'VARCHAR'
                         THEN nullif(json_extract_string(first_prediction, '$.generated_text'), '') END,
                    CASE WHEN json_type(first_prediction, '$.content') = 'VARCHAR'
                         THEN json_extract_string(first_prediction, '$.content') END,
                    CASE WHEN json_type(first_prediction, '$.text') = 'VARCHAR'
                         THEN json_extract_string(first_prediction, '$.text') END,
                    CASE WHEN json_type(first_prediction, '$.generated_text') = 'VARCHAR'
                         THEN json_extract_string(first_prediction, '$.generated_text') END)
             END
         END AS text
  FROM shapes
),
named AS (
  SELECT *, CASE WHEN body IS NULL THEN 'no_body' WHEN j IS NULL THEN 'invalid_json'
                 WHEN text IS NULL THEN 'unsupported_format' WHEN text = '' THEN 'empty_answer' END AS error
  FROM texts
),
decided AS (
  SELECT date_trunc('month', CAST(received_at AS DATE)) AS month,
         lower(regexp_replace(text, '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+', '')) AS head
  FROM named WHERE error IS NULL
)
SELECT CAST(month AS DATE) AS month,
       CASE WHEN starts_with(head, 'not allowed') THEN 'Not allowed' WHEN starts_with(head, 'not found') THEN 'Not found'
            WHEN starts_with(head, 'conditional') THEN 'Conditional' WHEN starts_with(head, 'allowed') THEN 'Allowed'
            ELSE 'Other' END AS decision,
       count(*) AS n_answers
FROM decided GROUP BY ALL
