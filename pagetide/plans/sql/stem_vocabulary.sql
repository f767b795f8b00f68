-- Porter's steps as a rule table, applied one step at a time. `shape` spells what precedes a
-- suffix as consonants and vowels; a rule applies if that matches its `needs` pattern.
-- # marks where -ed or -ing was removed, and E a final e that must stay.
WITH RECURSIVE rules AS (
    SELECT step, needs, split_part(rule, ':', 1) AS suffix, split_part(rule, ':', 2) AS replacement
    FROM (
        SELECT step, needs, unnest(string_split(rule_list, ' ')) AS rule
        FROM (VALUES
            (1, '', 'sses:ss ies:i ss:ss s'),
            (2, 'vc', 'eed:ee'),
            (2, 'v', 'ed:# ing:#'),
            (3, '', 'at#:ate bl#:ble iz#:ize ll#:ll ss#:ss zz#:zz'),
            (3, '', array_to_string([
                c || c || '#:' || c FOR c IN string_split('bcdfghjkmnpqrtvwx0123456789', '')
            ], ' ')),
            (3, '', 'w#:w x#:x y#:y'),
            (3, '^c+vc$', '#:e'),
            (4, '', '#'),
            (5, '.c$', 'y:i'),
            (6, 'vc', 'ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al'),
            (6, 'vc', 'entli:ent eli:e ousli:ous ization:ize ation:ate ator:ate alism:al'),
            (6, 'vc', 'iveness:ive fulness:ful ousness:ous aliti:al iviti:ive biliti:ble'),
            (7, 'vc', 'icate:ic ative alize:al iciti:ic ical:ic ful ness'),
            (8, 'vc.*vc', 'al ance ence er ic able ible ant ement ment ent'),
            (8, 'vc.*vc', 'ou ism ate iti ous ive ize'),
            (8, 'vc.*v', 'sion:s tion:t'),
            (9, '', 'we:we xe:xe ye:ye'),
            (9, '^c+vc$', 'e:E'),
            (10, 'vc', 'e E:e'),
            (11, 'vc.*v', 'll:l')
        ) AS listed (step, needs, rule_list)
    )
),
words AS (SELECT word, count(DISTINCT pagename) AS titles FROM title_words GROUP BY word),
progress (word, stem, done) AS (
    SELECT word, word, 0 FROM words
    UNION ALL
    SELECT word, if(regexp_matches(shape, needs), base || replacement, stem), done + 1
    FROM (
        SELECT
            word, stem, done, needs, replacement,
            left(stem, length(stem) - length(suffix)) AS base,
            regexp_replace(base, '(^|[aeiouy])y', '\1b', 'g') AS spelled,
            regexp_replace(regexp_replace(spelled, '[^aeiouy]', 'c', 'g'), '[^c]', 'v', 'g') AS shape
        FROM progress
        LEFT JOIN rules ON step = done + 1 AND length(word) > 2 AND ends_with(stem, suffix)
        WHERE done < 11
        QUALIFY row_number() OVER (PARTITION BY word ORDER BY length(suffix) DESC) = 1
    )
)
SELECT word, stem, titles FROM progress JOIN words USING (word) WHERE done = 11
