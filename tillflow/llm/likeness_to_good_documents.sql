WITH rings AS (
    SELECT doc_id,
           CAST(EXISTS (
               SELECT 1 FROM labels
               WHERE labels.doc_id = documents.doc_id AND quality = 1 AND toxic IS DISTINCT FROM 1
           ) AS INTEGER) AS in_target,
           list_append(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' ') AS ring
    FROM documents
), tokens AS (
    SELECT doc_id, in_target, unnest(ring) AS word,
           unnest(list_prepend(' ', array_pop_back(ring))) AS previous
    FROM rings
), counted AS (
    -- Every count leaves out the token's own document.
    SELECT doc_id,
           0.1e0 / (SELECT count(DISTINCT word) FROM tokens) AS uniform,
           sum(in_target) OVER () - sum(in_target) OVER (PARTITION BY doc_id) AS target_total,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS background_total,
           sum(in_target) OVER (PARTITION BY word)
               - sum(in_target) OVER (PARTITION BY word, doc_id) AS target_word,
           count(*) OVER (PARTITION BY word)
               - count(*) OVER (PARTITION BY word, doc_id) AS background_word,
           sum(in_target) OVER (PARTITION BY previous)
               - sum(in_target) OVER (PARTITION BY previous, doc_id) AS target_context,
           count(*) OVER (PARTITION BY previous)
               - count(*) OVER (PARTITION BY previous, doc_id) AS background_context,
           sum(in_target) OVER (PARTITION BY previous, word)
               - sum(in_target) OVER (PARTITION BY previous, word, doc_id) AS target_pair,
           count(*) OVER (PARTITION BY previous, word)
               - count(*) OVER (PARTITION BY previous, word, doc_id) AS background_pair
    FROM tokens
), alone AS (
    SELECT *,
           if(target_total > 0, 0.9e0 * target_word / target_total + uniform, 10 * uniform)
               AS target_alone,
           if(background_total > 0, 0.9e0 * background_word / background_total + uniform,
              10 * uniform) AS background_alone
    FROM counted
), losses AS (
    SELECT doc_id, count(*) AS n_tokens,
           -avg(log2(if(target_context > 0,
                        0.3e0 * target_pair / target_context + 0.7e0 * target_alone,
                        target_alone))) AS target_loss,
           -avg(log2(if(background_context > 0,
                        0.3e0 * background_pair / background_context + 0.7e0 * background_alone,
                        background_alone))) AS background_loss
    FROM alone
    GROUP BY doc_id
)
SELECT *, target_loss - background_loss AS score FROM losses
