-- From conversations with one row per turn. An escape is four characters longer than what it stands for.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), chats AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS listing,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained,
           sum(length('<s>[INST]' || role || '[/INST]' || text || '</s>')
               + 4 * len(regexp_extract_all(role || ' ' || text, '&|</?s>|\[/?INST\]')))::BIGINT AS formatted_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(listing) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256, formatted_chars
FROM chats
