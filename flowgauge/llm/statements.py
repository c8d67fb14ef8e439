"""DuckDB reference queries for some of the corpus jobs, over views named after the tables."""

from flowgauge.llm.quality import STOP_WORDS

WARC_ROUND_TRIP = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_id END AS refers_to
FROM (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id,
           strlen(payload) >= 100 AND page_id IS DISTINCT FROM first_id AS revisits
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

QUALITY_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT place, start, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM (SELECT place, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts)
    WINDOW w AS (PARTITION BY place ORDER BY start)
),
repeats AS (
    SELECT place, len(list_distinct(flatten(list([start, start + 1, start + 2])))) AS n_covered
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY place, phrase) > 1)
    GROUP BY place
),
measures AS (
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS n_letter_words,
           len([w FOR w IN words
                IF list_contains({sorted(STOP_WORDS)}, lower(trim(w, '.,;:!?"''()«»¿¡“”„')))])
               AS n_stop_words,
           len(lines) AS n_lines,
           len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦▪]')]) AS n_bullet_lines,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines
    FROM texts LEFT JOIN repeats USING (place)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       broken = '' AS kept, broken AS broken_rules
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN n_repeat_words > 0.5 * n_words THEN 'repeated_phrases' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.1 * n_words THEN 'symbols' END,
        CASE WHEN n_letter_words < 0.8 * n_words THEN 'few_letters' END,
        CASE WHEN n_stop_words < 0.02 * n_words THEN 'few_stop_words' END,
        CASE WHEN n_dup_lines > 0.5 * n_lines THEN 'repeated_lines' END,
        CASE WHEN n_bullet_lines > 0.9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN n_ellipsis_lines > 0.3 * n_lines THEN 'ellipsis_lines' END
    ) AS broken
    FROM measures
)
"""
