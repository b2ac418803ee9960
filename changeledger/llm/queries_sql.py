"""Reference DuckDB SQL for the expected results of the predefined text queries, where SQL can express them."""

TEXT_STATISTICS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT n, place, list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed),
repeated AS (SELECT n, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY n, run) > 1),
covered AS (SELECT n, count(DISTINCT place + step) AS repeat_words FROM repeated, range(8) AS steps(step) GROUP BY n)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (n)"""

ARCHIVE_RECORDS = """
WITH pages_by_payload AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages)
SELECT page_id, payload_bytes, if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM pages_by_payload"""

SOURCE_MIX = """
WITH sizes AS (SELECT source, sum(greatest(n_chars, 1)) AS size FROM documents GROUP BY source),
rates AS (SELECT source, round(sqrt(size) / sum(sqrt(size)) OVER () * sum(size) OVER () / size, 9) AS rate FROM sizes),
at_most AS (
    SELECT source, rate, copy::INTEGER AS copy,
           sum(exp(copy * ln(rate) - rate - lgamma(copy + 1))) OVER (PARTITION BY source ORDER BY copy) AS probability
    FROM rates, range(200) AS counts(copy)),
identified AS (SELECT *, concat_ws(':', 0, doc_id, md5(text)) AS identity FROM documents)
SELECT doc_id, text, lang, d.source, n_chars, rate, copy,
       ('0x' || md5(identity || ':' || copy)[:13])::BIGINT AS shuffle_key
FROM identified d JOIN at_most p ON d.source IS NOT DISTINCT FROM p.source
WHERE probability < (('0x' || md5(identity)[:13])::BIGINT + 0.5::DOUBLE) / 16 ** 13"""
