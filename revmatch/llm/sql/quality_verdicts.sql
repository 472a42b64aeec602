-- uses: document_words
WITH lines AS (
    SELECT doc_id, source, digest, line, len(words) AS n_words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
          FROM (SELECT doc_id, source, md5(text) AS digest,
                       unnest(string_split(text, chr(10))) AS line
                FROM document_words))
    WHERE len(words) > 0
), counted_lines AS (
    SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, normalised) > 5 AS frequent
    FROM lines
), weighed_lines AS (
    SELECT *, sum(n_words) OVER own AS all_words,
           sum(if(frequent, n_words, 0)) OVER own AS shared_words,
           all_words - shared_words < greatest(20, all_words / 2) AS at_risk
    FROM counted_lines
    WINDOW own AS (PARTITION BY doc_id)
), keepers AS (
    SELECT source AS host, normalised AS group_line,
           first(digest ORDER BY shared_words DESC, all_words DESC, digest DESC)
               FILTER (at_risk) AS keeper
    FROM weighed_lines
    WHERE frequent
    GROUP BY source, normalised
    HAVING count(DISTINCT digest) FILTER (NOT at_risk)
           <= least(5, count(DISTINCT digest) FILTER (at_risk) - 1)
), judged_lines AS (
    SELECT *, frequent AND keeper IS NULL AS unclaimed,
           all_words - sum(if(frequent AND keeper IS NULL, n_words, 0)) OVER (PARTITION BY doc_id)
               >= greatest(20, all_words / 2) AS saved,
           if(saved, unclaimed, frequent) AS removed
    FROM weighed_lines LEFT JOIN keepers
         ON source IS NOT DISTINCT FROM host AND normalised = group_line AND digest = keeper
), line_measures AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeats, count(*) FILTER (removed) AS gone,
           sum(n_words) FILTER (removed) AS words_gone
    FROM judged_lines
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER in_order
                               || ' ' || lead(word, 2) OVER in_order AS trigram
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM document_words)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(trigram) OVER (PARTITION BY doc_id, trigram) > 1),
         range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       ifnull(repeats, 0) AS n_dup_lines, ifnull(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_words - ifnull(words_gone, 0) >= greatest(20, n_words / 2) AS kept,
       ifnull(gone, 0) AS n_lines_removed, ifnull(words_gone, 0)::BIGINT AS n_words_removed
FROM document_words LEFT JOIN line_measures USING (doc_id) LEFT JOIN repeated USING (doc_id)
