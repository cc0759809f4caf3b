-- The measurements, the failure bits and the verdicts of both policies.
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), phrases AS (
    SELECT id, place, word || ' ' || lead(word) OVER texts || ' ' || lead(word, 2) OVER texts AS phrase
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW texts AS (PARTITION BY id ORDER BY place)
), repeats AS (
    SELECT id, count(DISTINCT place + step) AS covered
    FROM (FROM phrases QUALIFY count(phrase) OVER (PARTITION BY id, phrase) > 1), range(3) AS steps (step)
    GROUP BY id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words, len(lines) AS n_lines,
           len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len([1 FOR line IN lines IF regexp_matches(line, '^ *[-*•‣◦] ')]) AS n_bullet_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN repeats USING (id)
), ledger AS (
    SELECT *, (if(n_words < 50, 1, 0) + if(100 * n_repeat_words > 50 * n_words, 2, 0)
               + if(n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines, 4, 0)
               + if(100 * n_symbols > 10 * n_words, 8, 0) + if(word_chars < 3 * n_words, 16, 0)
               + if(word_chars > 12 * n_words, 32, 0) + if(100 * n_letters < 60 * word_chars, 64, 0)
               + if(100 * n_capitals > 50 * n_letters, 128, 0)
               + if(100 * n_bullet_lines > 90 * n_lines, 256, 0)
               + if(100 * n_ellipsis_lines > 30 * n_lines, 512, 0))::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures & 3 > 0 AS base_failed,
       failures & (1 + 2 + 4 + 8 + 128) = 0 AND bit_count(failures) <= 1 AS kept, 2 AS policy_version,
       n_lines, n_letters, n_capitals, n_bullet_lines, n_ellipsis_lines, failures
FROM ledger
