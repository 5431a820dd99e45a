WITH texts AS (
    SELECT doc_id, text,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) AS steps(step)
    GROUP BY doc_id
), stop_words AS (
    -- Frequent function words of English, German, French and Spanish.
    SELECT unnest([word, upper(word), upper(word[1]) || word[2:]]) AS word
    FROM unnest(regexp_extract_all('
        a and are as at be by for from in is it of on that the this to was with
        als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
        au avec dans de du en est et la le les par pas pour que qui sur un une
        al con del el es las lo los no para por se su una y', '\S+')) AS listed(word)
), stopped AS (
    SELECT doc_id, count(*) AS n FROM words SEMI JOIN stop_words USING (word) GROUP BY doc_id
), counted AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated.n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        concat_ws(',',
            CASE WHEN n_words < 10 THEN 'words' END,
            CASE WHEN word_chars NOT BETWEEN 3 * n_words - 20 AND 10 * n_words + 20 THEN 'word_length' END,
            CASE WHEN 10 * n_symbols > n_words THEN 'symbols_per_word' END,
            CASE WHEN 2 * len(regexp_extract_all(text, '\p{Lu}')) > word_chars THEN 'capital_share' END,
            CASE WHEN 50 * (coalesce(stopped.n, 0) + 0.95) < n_words THEN 'stop_word_share' END,
            CASE WHEN 5 * n_repeat_words > n_words THEN 'repeated_word_share' END,
            CASE WHEN 5 * n_dup_lines > 2 * len(lines) THEN 'repeated_line_share' END,
            CASE WHEN n_words < 2 * len(lines) THEN 'words_per_line' END
        ) AS failed
    FROM texts LEFT JOIN repeated USING (doc_id) LEFT JOIN stopped USING (doc_id)
)
SELECT * EXCLUDE (failed), failed = '' AS kept, failed FROM counted
