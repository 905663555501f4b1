"""DuckDB SQL reference implementations of selected corpus jobs, used to verify the Spark output in tests."""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

URL_VERDICTS_SQL = """
WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda place:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * place + 1, 5))::INTEGER]), '')
           AS payload_digest,
       IF(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
TEXT_WORDS_SQL = (
    rf"regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAPS_SQL = f"""
WITH texts AS (
    SELECT doc_id, {TEXT_WORDS_SQL} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[first:first + 9], ' ') FOR first IN range(1, greatest(2, len(words) - 8))])
               AS passage
    FROM (SELECT item_id, {TEXT_WORDS_SQL} AS words FROM benchmark)
    WHERE len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)])
               AS passage
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), phrases AS (
    SELECT lang, phrase, size, count(*) AS f, string_split(phrase, ' ') AS words
    FROM (SELECT lang, size, unnest([array_to_string(words[first:first + size - 1], ' ')
                                     FOR first IN range(1, len(words) - size + 2)]) AS phrase
          FROM pieces, range(1, 6) AS sizes(size))
    GROUP BY lang, phrase, size
    HAVING f >= 100
), insides AS (
    SELECT lang, f, array_to_string(words[first:last], ' ') AS phrase
    FROM phrases, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last)
    WHERE first < last AND last <= size AND last - first + 1 < size
), cuts AS (
    SELECT lang, phrase, f AS a, cut,
           array_to_string(words[:cut], ' ') AS head, array_to_string(words[cut + 1:], ' ') AS tail
    FROM phrases, range(1, 5) AS cuts(cut)
    WHERE cut < size AND NOT EXISTS (
        FROM insides WHERE insides.lang = phrases.lang AND insides.phrase = phrases.phrase AND insides.f >= phrases.f)
), weakest AS (
    SELECT lang, phrase, a, l, r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, phrase AS head, f AS l FROM phrases) USING (lang, head)
    JOIN (SELECT lang, phrase AS tail, f AS r FROM phrases) USING (lang, tail)
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest
QUALIFY rank <= 2000
"""

BENCHMARK_SEARCH_SQL = f"""
WITH texts AS (
    SELECT doc_id, {TEXT_WORDS_SQL} AS terms FROM documents
), corpus AS (
    SELECT count(*) AS documents, sum(len(terms))::BIGINT AS all_terms FROM texts WHERE len(terms) > 0
), postings AS (
    SELECT doc_id, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM texts)
    GROUP BY doc_id, n, term
), scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * documents // all_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({TEXT_WORDS_SQL}) AS term FROM benchmark) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""
