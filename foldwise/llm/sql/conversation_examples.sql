WITH turns AS (
    -- A backslash goes in front of every bar that could complete a control string.
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
        '<|im_start|>' || coalesce(role, '') || chr(10) AS header,
        regexp_replace(coalesce(text, ''), '<(\\*)\|', '<\1\\|', 'g') AS body
    FROM conversations
), prefixes AS (
    SELECT conv_id, role, body,
        count(*) FILTER (role = 'assistant') OVER so_far - 1 AS example,
        string_agg(header || body || '<|im_end|>' || chr(10), '') OVER so_far AS transcript
    FROM turns
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING)
)
SELECT conv_id, example::INTEGER AS example, length(transcript) AS n_chars, length(body) AS loss_chars,
    sha256(transcript) AS text_sha256
FROM prefixes
WHERE role = 'assistant'
