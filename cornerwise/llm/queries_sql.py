"""DuckDB's SQL for the corpus queries whose result SQL can state. The tests compare the queries with it."""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR keeper = doc_id), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
worded AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first_id
    FROM texts
),
judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(if(len(words) < 200, 'A', ''), if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
                  if(regexp_matches(text, '[#$%&*|]'), 'D', ''), if(first_id < doc_id, 'E', '')) AS fails
    FROM worded
),
names AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name),
orders AS (
    SELECT [a.name, b.name, c.name, d.name, e.name] AS names FROM names a, names b, names c, names d, names e
    WHERE len(list_distinct([a.name, b.name, c.name, d.name, e.name])) = 5
),
applied AS (
    SELECT judged.*, array_to_string(names, '') AS filter_order, step::INT AS step, names[step] AS filter_name,
           contains(fails, names[step]) AS failing, list_has_any(string_split(fails, ''), names[:step - 1]) AS gone
    FROM judged, orders, range(1, 6) steps(step)
),
counted AS (
    SELECT part, filter_order, step, count(*) FILTER (NOT failing AND NOT gone) AS kept,
           count(*) FILTER (failing AND NOT gone) AS removed, count(*) FILTER (failing AND gone) AS redundant,
           count(*) FILTER (fails = filter_name) AS unique_fails,
           count(*) FILTER (failing AND NOT gone AND good) AS good_lost,
           count(*) FILTER (failing AND NOT gone AND toxic) AS toxic_lost, filter_name
    FROM applied GROUP BY part, filter_order, step, filter_name
)
SELECT * EXCLUDE (filter_name), (sum(removed) OVER (PARTITION BY part, filter_name))::BIGINT AS shapley, filter_name
FROM counted
"""

# The counts alone: SQL has no positions of matches.
BASE_SECRET_COUNTS = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[^\x00-\x7F]', '?', 'g') AS text FROM documents),
matched AS (
    SELECT doc_id, regexp_extract_all(text, 'AKIA[A-Z0-9]+') AS ids, regexp_extract_all(text, '[0-9a-f]+') AS digits,
           regexp_extract_all(
               text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
           ) AS assigned
    FROM texts
)
SELECT doc_id, len([found FOR found IN assigned IF length(found) >= 12]) AS n_assign,
       len([found FOR found IN ids IF length(found) >= 18]) AS n_access,
       len([found FOR found IN digits IF length(found) >= 16]) AS n_hex
FROM matched
"""

WORD_OCCURRENCES = r"""
SELECT doc_id, translate(unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM documents
"""

# Over a table `occurrences`. Near words are found by another method: deleting each code point in turn.
VARIANTS_FROM_OCCURRENCES = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
),
places AS (SELECT word, unnest(range(length(word))) AS place FROM words),
shortened AS (SELECT word, place, left(word, place) || substr(word, place + 2) AS rest FROM places),
deletions AS (SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)),
near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM deletions UNION SELECT rest, word FROM deletions
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN words ON words.word = other GROUP BY near.word
),
formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(other_n >= 10 * n, other, NULL) AS form,
           if(other_n >= 10 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
followed AS (
    SELECT word, word AS root, form AS onward FROM formed
    UNION ALL SELECT followed.word, formed.word, formed.form FROM followed JOIN formed ON formed.word = onward
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN followed USING (word) WHERE onward IS NULL
"""

SPELLING_VARIANTS = f"WITH occurrences AS ({WORD_OCCURRENCES}) SELECT * FROM ({VARIANTS_FROM_OCCURRENCES})"
