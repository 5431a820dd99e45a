WITH lines AS MATERIALIZED (
    SELECT doc_id, line,
        regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        row_number() OVER (ORDER BY doc_id, number) AS place
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), firsts AS MATERIALIZED (
    SELECT words, min(place) AS place FROM lines WHERE len(words) > 0 GROUP BY words
), ends AS MATERIALIZED (
    -- If one edit leaves seven words unchanged, the first four or the last four are among them.
    SELECT words, place, unnest([words[:4], words[-4:]]) AS stretch FROM firsts WHERE len(words) >= 7
), pairs AS (
    SELECT later.place, later.words AS a, earlier.words AS b,
        list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(later.words, earlier.words)], true) AS cut
    FROM ends AS later JOIN ends AS earlier ON later.stretch = earlier.stretch AND later.place > earlier.place
    WHERE abs(len(later.words) - len(earlier.words)) <= 1
        AND 1 - 1 / greatest(len(later.words), len(earlier.words)) >= 0.875
), near AS (
    SELECT place FROM pairs WHERE a[cut + 1:] = b[cut + 1:] OR a[cut + 1:] = b[cut:] OR a[cut:] = b[cut + 1:]
), judged AS (
    SELECT doc_id, line, place,
        len(words) > 0 AND place NOT IN (SELECT place FROM firsts) AS is_exact,
        place IN (SELECT place FROM near) AS is_near
    FROM lines
)
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_exact AND NOT is_near), '')
    END AS text,
    count(*) FILTER (is_exact) AS n_exact_lines,
    count(*) FILTER (is_near) AS n_near_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
