-- Per document, the basic counts and the verdict of the default quality rules.
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS MATERIALIZED (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM parts
), windows AS (
    SELECT row_no, i, list(word) OVER (PARTITION BY row_no ORDER BY i ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS ahead
    FROM numbered
), repeats AS (
    SELECT row_no, count(DISTINCT word_no) AS n
    FROM (FROM windows WHERE len(ahead) = 8 QUALIFY count(*) OVER (PARTITION BY row_no, ahead) > 1),
         unnest(range(i, i + 8)) AS covered(word_no)
    GROUP BY row_no
), stop_words AS (
    SELECT unnest(string_split(
        'the of and to a in is that it for was on with as be by this are at from have '
        || 'der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als '
        || 'de la le et les des en un du une que pour est par qui dans avec sur pas au '
        || 'de la que el en y los se del las un por con no su una para es al lo', ' ')) AS stop
), stops AS (
    SELECT row_no, count(*) AS n FROM numbered
    WHERE word IN (SELECT unnest([stop, upper(stop[1]) || stop[2:], upper(stop)]) FROM stop_words)
    GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(regexp_extract_all(body, '!')) AS n_exclamations,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]'))) AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$'))) AS n_ellipsis_lines,
           len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_doubled_words,
           coalesce(repeats.n, 0) AS n_repeat_words, coalesce(stops.n, 0) AS n_stop_words
    FROM parts LEFT JOIN repeats USING (row_no) LEFT JOIN stops USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'too_few_words' END,
        CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeated_passages' END,
        CASE WHEN n_words > 100000 THEN 'too_many_words' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'odd_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
        CASE WHEN 5 * n_exclamations > n_words THEN 'many_exclamations' END,
        CASE WHEN 100 * n_stop_words < 3 * n_words THEN 'few_stop_words' END,
        CASE WHEN 10 * n_doubled_words > 3 * n_words THEN 'doubled_words' END,
        CASE WHEN 10 * n_dup_lines > 6 * n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'mostly_bullets' END,
        CASE WHEN 10 * n_ellipsis_lines > 3 * n_lines THEN 'many_ellipses' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
