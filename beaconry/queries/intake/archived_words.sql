-- uses: archived_beacons
WITH words AS (
    SELECT line_no, target, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (
        SELECT *, string_split(if(target = 'statuses', body,
                                  regexp_replace(body[20:], '^(\d{3}/\d{3})?(/A=[-0-9]\d{5})?', '')), ' ') AS list
        FROM archived_beacons
    )
), forms AS (
    SELECT target, form, replace(replace(replace(pattern, '<N>', '<I>(\.\d+)?'), '<I>', '[+-]?<U>'), '<U>', '\d{1,4}') AS regex
    FROM (VALUES
        ('positions', 'W', '!W\d\d!'), ('positions', 'id', 'id[[:xdigit:]]{8}'), ('positions', 'fpm', '<I>fpm'),
        ('positions', 'rot', '<N>rot'), ('positions', 'e', '<I>e'), ('positions', 'kHz', '<N>kHz'),
        ('positions', 'dB', '<N>dB'), ('positions', 'gps', 'gps<I>x<I>'), ('positions', 'FL', 'FL<N>'),
        ('positions', 'dBm', '<N>dBm'), ('positions', 's', 's<N>'), ('positions', 'h', 'h[[:xdigit:]]{2}'),
        ('positions', 'r', 'r[[:xdigit:]]{6}'),
        ('statuses', 'v', '(?s)v<U>\.<U>\.<U>(\..+)?'), ('statuses', 'CPU', 'CPU:<N>'),
        ('statuses', 'RAM', 'RAM:<N>/<N>MB'), ('statuses', 'NTP', 'NTP:<N>ms/<N>ppm'), ('statuses', 'V', '<N>V'),
        ('statuses', 'A', '<N>A'), ('statuses', 'C', '<N>C'), ('statuses', 'Acfts', '<U>/<U>Acfts\[1h\]'),
        ('statuses', 'Lat', 'Lat:<N>s'),
        ('statuses', 'RF', 'RF:<I>[+-]<U>(\.\d+)?ppm/<N>dB(/<N>dB@10km\[\d{1,9}\](/<N>dB@10km\[<U>/<U>\])?)?')
    ) AS listed(target, form, pattern)
), known AS (
    SELECT target, word, form
    FROM (SELECT DISTINCT target, word FROM words) JOIN forms USING (target)
    WHERE CASE WHEN contains(word, form) THEN regexp_full_match(word, regex) END
), marked AS (
    SELECT *, form IS NOT NULL AND place = min(place) OVER (PARTITION BY line_no, form) AS is_taken
    FROM words LEFT JOIN known USING (target, word)
)
SELECT line_no,
       map_from_entries(list((form, word)) FILTER (is_taken)) AS word,
       map_from_entries(list((form, regexp_extract_all(word, '[+-]?\d+(?:\.\d+)?')::DOUBLE[])) FILTER (is_taken)) AS numbers,
       string_agg(word, ' ' ORDER BY place) FILTER (NOT is_taken AND word <> '') AS unparsed
FROM marked
GROUP BY line_no
