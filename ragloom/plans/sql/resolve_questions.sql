-- The question each request asks: custom text, else the named preset, else the default.
WITH resolved AS (
  SELECT r.request_id,
         regexp_replace(r.question, '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS custom,
         p.question AS preset_question,
         (SELECT min(question) FROM question_presets WHERE is_default) AS default_question
  FROM ask_requests r LEFT JOIN question_presets p ON p.preset = r.preset
),
questions AS (
  SELECT request_id,
         CASE WHEN coalesce(custom, '') <> '' THEN custom
              WHEN preset_question IS NOT NULL THEN preset_question ELSE default_question END AS question,
         CASE WHEN coalesce(custom, '') <> '' THEN 'custom'
              WHEN preset_question IS NOT NULL THEN 'preset' ELSE 'default' END AS source
  FROM resolved
)
SELECT request_id, question, source FROM questions
