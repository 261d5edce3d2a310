WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT row, unnest(generate_series(1, len(words) - 7)) AS first, unnest([
        array_to_string(words[n:n + 7], ' ') FOR n IN generate_series(1, len(words) - 7)
    ]) AS passage
    FROM split
), repeated AS (
    SELECT row, unnest(range(first, first + 8)) AS word
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, passage) > 1)
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(whole, '[A-Z]')) AS n_capitals,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT word) FROM repeated WHERE repeated.row = split.row) AS n_repeat_words
    FROM split
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT (
        base_failed
        OR 4 * n_symbols > n_words
        OR 2 * n_capitals > word_chars
        OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
        OR (n_lines >= 10 AND 10 * n_dup_lines > 7 * n_lines)
    ) AS kept
FROM measured
