"""SQL (DuckDB) stating the expected result of each query.

Each constant is one SELECT over views named after the line tables
(``corpus_lines``, ``sample_lines``, ``weight_lines``). The SQL restates the
parsing, tokenizing and ranking rules independently of the Spark code and is
used by the tests to compare results. Doubles are compared after rounding, as
the two engines may differ in the last bit of a logarithm.
"""

from __future__ import annotations


def _lines(table: str, p: str) -> str:
    return rf"""{p}_lines AS (
  SELECT DISTINCT path, "offset", regexp_replace(line, '\r$', '') AS line FROM {table}
)"""


def _corpus(table: str, p: str) -> str:
    return (
        _lines(table, p)
        + rf""",
{p}_parsed AS (
  SELECT path, "offset", line, string_split(regexp_replace(line, '(<====>)+$', ''), '<====>') AS f
  FROM {p}_lines
),
{p}_classified AS (
  SELECT path, "offset", line, len(f)::INTEGER AS n_fields,
    CASE WHEN NOT regexp_matches(line, '[^\x00-\x20]') THEN 'blank'
         WHEN len(f) < 2 THEN 'malformed'
         WHEN len(f) = 2 THEN 'bodyless'
         WHEN contains(f[2], chr(9)) THEN 'malformed'
         ELSE 'record' END AS status,
    f[1] AS title, f[2] AS doc_id, f[3] AS text
  FROM {p}_parsed
),
{p}_records AS (
  SELECT path, "offset", title, doc_id, text FROM {p}_classified WHERE status = 'record'
)"""
    )


def _tokens_expr(c: str) -> str:
    return rf"""list_filter(string_split_regex(lower(regexp_replace({c}, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[ \t\n\r\f]+'), lambda x: x <> '')"""


def _tokens(p: str) -> str:
    return rf""",
{p}_token_lists AS (
  SELECT path, "offset", doc_id, {_tokens_expr('text')} AS t FROM {p}_records
),
{p}_tokens AS (
  SELECT path, "offset", doc_id, (generate_subscripts(t, 1) - 1)::INTEGER AS seq, unnest(t) AS term
  FROM {p}_token_lists
)"""


_WEIGHTING = r""",
counts AS (
  SELECT doc_id, term, count(*)::BIGINT AS freq FROM c_tokens GROUP BY doc_id, term
),
counts_max AS (
  SELECT doc_id, term, freq, max(freq) OVER (PARTITION BY doc_id) AS max_freq FROM counts
),
tf AS (
  SELECT doc_id, term, 0.5 + 0.5 * (freq::DOUBLE / max_freq::DOUBLE) AS tf FROM counts_max
),
n AS (SELECT count(*)::BIGINT AS n_docs FROM c_records),
df AS (SELECT term, count(*)::BIGINT AS doc_freq FROM counts GROUP BY term),
term_stats AS (SELECT term, doc_freq, n_docs FROM df CROSS JOIN n),
idf AS (
  SELECT term, doc_freq, n_docs, log10(n_docs::DOUBLE / doc_freq::DOUBLE) AS idf FROM term_stats
),
weights AS (
  SELECT tf.doc_id, tf.term, tf.tf, idf.idf, tf.tf * idf.idf AS tfidf FROM tf JOIN idf USING (term)
)"""

# Common tables c_records and c_tokens, to be followed by a SELECT or more tables.
CORPUS_TOKENS_SQL = "WITH " + _corpus("corpus_lines", "c") + _tokens("c")
_WEIGHTED = CORPUS_TOKENS_SQL + _WEIGHTING


def _supplied(p: str = "w") -> str:
    return (
        _lines("weight_lines", p)
        + rf""",
{p}_parsed AS (
  SELECT path, "offset", line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM {p}_lines
),
{p}_classified AS (
  SELECT path, "offset", line,
    CASE WHEN NOT regexp_matches(line, '[^\x00-\x20]') THEN 'blank'
         WHEN len(f) < 3 THEN 'malformed'
         WHEN NOT regexp_matches(f[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'malformed'
         WHEN TRY_CAST(f[3] AS DOUBLE) IS NULL OR isinf(TRY_CAST(f[3] AS DOUBLE)) THEN 'malformed'
         ELSE 'weight' END AS status,
    f[1] AS doc_id, f[2] AS term, TRY_CAST(f[3] AS DOUBLE) AS v
  FROM {p}_parsed
),
{p}_rows AS (
  SELECT path, "offset", doc_id, term, v AS tfidf FROM {p}_classified WHERE status = 'weight'
),
{p}_resolved AS (
  SELECT doc_id, term, max(tfidf) AS tfidf FROM {p}_rows GROUP BY doc_id, term
)"""
    )


def _summary_steps(docs: str, weights: str, cut_tab: bool = True, integer_ids: bool = False) -> str:
    """CTEs from resolved documents ``docs(doc_id, text)`` and weights ``weights(doc_id, term, tfidf)``."""
    text = "split_part(text, chr(9), 1)" if cut_tab else "text"
    id_filter = r"WHERE regexp_matches(doc_id, '^[+-]?[0-9]+$') AND TRY_CAST(doc_id AS BIGINT) IS NOT NULL" if integer_ids else ""
    return rf""",
s_docs AS (SELECT doc_id, {text} AS text FROM {docs} {id_filter}),
s_piece_lists AS (
  SELECT doc_id, string_split_regex(regexp_replace(text, '(\. )+$', ''), '\. ') AS p FROM s_docs
),
s_pieces AS (
  SELECT doc_id, (generate_subscripts(p, 1) - 1)::INTEGER AS pos, unnest(p) AS piece FROM s_piece_lists
),
s_split AS (
  SELECT doc_id, pos, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sentence FROM s_pieces
),
s_candidates AS (
  SELECT doc_id, pos, sentence FROM s_split WHERE regexp_matches(sentence, '[A-Za-z0-9]')
),
s_terms AS (
  SELECT DISTINCT doc_id, pos, unnest({_tokens_expr('sentence')}) AS term FROM s_candidates
),
s_weighted AS (
  SELECT t.doc_id, t.pos, t.term, w.tfidf FROM s_terms t LEFT JOIN {weights} w USING (doc_id, term)
),
s_top_terms AS (
  SELECT doc_id, pos, rank, term, tfidf FROM (
    SELECT doc_id, pos, term, tfidf,
      row_number() OVER (PARTITION BY doc_id, pos ORDER BY tfidf DESC, term) AS rank
    FROM s_weighted WHERE tfidf IS NOT NULL) WHERE rank <= 5
),
s_sums AS (
  SELECT doc_id, pos,
    list_reduce(list_prepend(0.0::DOUBLE, coalesce(list(tfidf ORDER BY tfidf DESC), [])), lambda a, x: a + x) AS score
  FROM s_top_terms GROUP BY doc_id, pos
),
s_scored AS (
  SELECT c.doc_id, c.pos, c.sentence, coalesce(s.score, 0.0) AS score
  FROM s_candidates c LEFT JOIN s_sums s USING (doc_id, pos)
),
s_deduped AS (
  SELECT doc_id, pos, sentence, score FROM (
    SELECT *, max(pos) OVER (PARTITION BY doc_id, sentence) AS last_pos FROM s_scored
  ) WHERE pos = last_pos
),
s_top AS (
  SELECT doc_id, rank, pos, sentence, score FROM (
    SELECT *, row_number() OVER (
      PARTITION BY doc_id
      ORDER BY score DESC, regexp_replace(sentence, '([\x{{E000}}-\x{{FFFF}}])', chr(1114111) || '\1', 'g')
    ) AS rank FROM s_deduped
  ) WHERE rank <= 3
),
s_ordered AS (
  SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY pos)::INTEGER AS ord, pos, sentence FROM s_top
),
s_assembled AS (
  SELECT doc_id, string_agg(sentence, '. ' ORDER BY pos) || '.' AS summary FROM s_top GROUP BY doc_id
),
s_summaries AS (
  SELECT TRY_CAST(doc_id AS BIGINT) AS doc_id, summary FROM s_assembled
  WHERE regexp_matches(doc_id, '^[+-]?[0-9]+$') AND TRY_CAST(doc_id AS BIGINT) IS NOT NULL
)"""


_CORPUS_SUMMARY = (
    _WEIGHTED
    + """,
c_resolved AS (SELECT doc_id, max(text) AS text, count(*)::BIGINT AS records FROM c_records GROUP BY doc_id)"""
    + _summary_steps("c_resolved", "weights")
)

_SAMPLE_SUMMARY = (
    "WITH "
    + _corpus("sample_lines", "s0")
    + ",\n"
    + _supplied("w")
    + """,
s0_resolved AS (SELECT doc_id, max(text) AS text FROM s0_records GROUP BY doc_id)"""
    + _summary_steps("s0_resolved", "w_resolved", integer_ids=True)
)

READ_CORPUS_SQL = "WITH " + _corpus("corpus_lines", "c") + "\nSELECT path, \"offset\", title, doc_id, text FROM c_records"

DROP_BLANK_LINES_SQL = (
    "WITH " + _lines("corpus_lines", "c") + "\nSELECT path, \"offset\", line FROM c_lines WHERE regexp_matches(line, '[^\\x00-\\x20]')"
)

DROP_BODYLESS_RECORDS_SQL = (
    "WITH " + _corpus("corpus_lines", "c") + "\nSELECT path, \"offset\", line, n_fields FROM c_classified WHERE status = 'record'"
)

TOKENIZE_CORPUS_SQL = CORPUS_TOKENS_SQL + "\nSELECT path, \"offset\", doc_id, seq, term FROM c_tokens"

TERM_COUNTS_SQL = _WEIGHTED + "\nSELECT doc_id, term, freq FROM counts"

MAX_TERM_FREQUENCY_SQL = _WEIGHTED + "\nSELECT doc_id, term, freq, max_freq FROM counts_max"

AUGMENTED_TF_SQL = _WEIGHTED + "\nSELECT doc_id, term, tf FROM tf"

DOCUMENT_COUNT_SQL = "WITH " + _corpus("corpus_lines", "c") + "\nSELECT count(*)::BIGINT AS n_docs FROM c_records"

DOCUMENT_FREQUENCY_SQL = _WEIGHTED + "\nSELECT term, doc_freq FROM df"

ATTACH_CORPUS_SIZE_SQL = _WEIGHTED + "\nSELECT term, doc_freq, n_docs FROM term_stats"

INVERSE_DOCUMENT_FREQUENCY_SQL = _WEIGHTED + "\nSELECT term, doc_freq, n_docs, idf FROM idf"

TFIDF_WEIGHTS_SQL = _WEIGHTED + "\nSELECT doc_id, term, tf, idf, tfidf FROM weights"

CORPUS_WEIGHTS_SQL = _WEIGHTED + "\nSELECT doc_id, term, tfidf FROM weights"

SORTED_WEIGHTS_SQL = (
    _WEIGHTED + "\nSELECT row_number() OVER (ORDER BY term, doc_id)::BIGINT AS seq, doc_id, term, tfidf FROM weights"
)

TOP_TERMS_PER_DOCUMENT_SQL = (
    _WEIGHTED
    + """
SELECT doc_id, rank::INTEGER AS rank, term, tfidf FROM (
  SELECT doc_id, term, tfidf, row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term) AS rank FROM weights
) WHERE rank <= 10"""
)

BEST_DOCUMENTS_PER_TERM_SQL = (
    _WEIGHTED
    + """
SELECT term, rank::INTEGER AS rank, doc_id, tfidf FROM (
  SELECT doc_id, term, tfidf, row_number() OVER (PARTITION BY term ORDER BY tfidf DESC, doc_id) AS rank FROM weights
) WHERE rank <= 10"""
)

CORPUS_PROFILE_SQL = (
    _WEIGHTED
    + """,
repeats AS (
  SELECT coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows FROM (
    SELECT count(*) AS n FROM corpus_lines GROUP BY path, "offset")
),
kinds AS (
  SELECT count(*)::BIGINT AS lines,
    count(*) FILTER (WHERE status = 'blank')::BIGINT AS blank,
    count(*) FILTER (WHERE status = 'bodyless')::BIGINT AS bodyless,
    count(*) FILTER (WHERE status = 'malformed')::BIGINT AS malformed,
    count(*) FILTER (WHERE status = 'record')::BIGINT AS records,
    count(DISTINCT doc_id) FILTER (WHERE status = 'record')::BIGINT AS ids
  FROM c_classified
)
SELECT lines, repeated_rows, blank, bodyless, malformed, records, ids,
  (SELECT count(*) FROM c_tokens)::BIGINT AS tokens,
  (SELECT count(*) FROM counts)::BIGINT AS pairs,
  (SELECT count(DISTINCT term) FROM counts)::BIGINT AS vocabulary
FROM kinds CROSS JOIN repeats"""
)

MALFORMED_LINE_REPORT_SQL = (
    "WITH "
    + _corpus("corpus_lines", "c")
    + r"""
SELECT path,
  strptime(regexp_extract(path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d')::DATE AS day,
  count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE status = 'record')::BIGINT AS records,
  count(*) FILTER (WHERE status = 'blank')::BIGINT AS blank,
  count(*) FILTER (WHERE status = 'bodyless')::BIGINT AS bodyless,
  count(*) FILTER (WHERE status = 'malformed')::BIGINT AS malformed
FROM c_classified GROUP BY path"""
)

REPEATED_DOC_IDS_SQL = (
    "WITH "
    + _corpus("corpus_lines", "c")
    + """
SELECT doc_id, count(*)::BIGINT AS records, count(DISTINCT text)::BIGINT AS texts, count(DISTINCT path)::BIGINT AS files
FROM c_records GROUP BY doc_id HAVING count(*) > 1"""
)

ID_COLLISIONS_SQL = (
    "WITH "
    + _corpus("corpus_lines", "c")
    + r""",
spellings AS (
  SELECT DISTINCT doc_id, TRY_CAST(doc_id AS BIGINT) AS id FROM c_records
  WHERE regexp_matches(doc_id, '^[+-]?[0-9]+$') AND TRY_CAST(doc_id AS BIGINT) IS NOT NULL
)
SELECT id AS doc_id, list_sort(list(doc_id)) AS spellings, count(*)::INTEGER AS n
FROM spellings GROUP BY id HAVING count(*) >= 2"""
)

DOCUMENT_PROFILE_SQL = (
    _WEIGHTED
    + """,
per_record AS (
  SELECT doc_id, count(*)::BIGINT AS records, sum(len(t))::BIGINT AS tokens, sum(length(text))::BIGINT AS chars
  FROM c_records JOIN c_token_lists USING (path, "offset", doc_id) GROUP BY doc_id
),
per_term AS (SELECT doc_id, count(*)::BIGINT AS terms, max(freq)::BIGINT AS max_freq FROM counts GROUP BY doc_id)
SELECT doc_id, records, tokens, coalesce(terms, 0)::BIGINT AS terms, coalesce(max_freq, 0)::BIGINT AS max_freq, chars
FROM per_record LEFT JOIN per_term USING (doc_id)"""
)

READ_TERM_TABLE_SQL = "WITH " + _supplied("w") + "\nSELECT path, \"offset\", doc_id, term, tfidf FROM w_rows"

WEIGHT_TABLE_AUDIT_SQL = (
    "WITH "
    + _supplied("w")
    + """,
per_key AS (SELECT doc_id, term, count(*) AS n, count(DISTINCT tfidf) AS v FROM w_rows GROUP BY doc_id, term)
SELECT
  (SELECT count(*) FROM w_classified)::BIGINT AS lines,
  (SELECT count(*) FROM w_classified WHERE status = 'blank')::BIGINT AS blank,
  (SELECT count(*) FROM w_classified WHERE status = 'malformed')::BIGINT AS malformed,
  (SELECT count(*) FROM w_rows)::BIGINT AS weights,
  (SELECT count(*) FROM per_key)::BIGINT AS keys,
  (SELECT count(*) FROM per_key WHERE n > 1)::BIGINT AS repeated_keys,
  (SELECT count(*) FROM per_key WHERE v > 1)::BIGINT AS conflicting_keys,
  (SELECT count(*) FROM w_rows WHERE tfidf = 0.0)::BIGINT AS zero_weights"""
)

_SAMPLE_AND_WEIGHTS = "WITH " + _corpus("sample_lines", "s0") + ",\n" + _supplied("w")

DOCUMENTS_WITHOUT_WEIGHTS_SQL = (
    _SAMPLE_AND_WEIGHTS
    + """
SELECT doc_id, count(*)::BIGINT AS records FROM s0_records
WHERE doc_id NOT IN (SELECT doc_id FROM w_rows) GROUP BY doc_id"""
)

ORPHAN_WEIGHTS_SQL = (
    _SAMPLE_AND_WEIGHTS
    + """
SELECT doc_id, count(*)::BIGINT AS weights FROM w_rows
WHERE doc_id NOT IN (SELECT doc_id FROM s0_records) GROUP BY doc_id"""
)

JOIN_DOCUMENTS_WEIGHTS_SQL = (
    _SAMPLE_AND_WEIGHTS
    + """
SELECT d.doc_id, w.term, w.tfidf FROM (SELECT DISTINCT doc_id FROM s0_records) d LEFT JOIN w_resolved w USING (doc_id)"""
)

RESOLVE_DUPLICATE_KEYS_SQL = (
    "WITH " + _corpus("corpus_lines", "c") + "\nSELECT doc_id, max(text) AS text, count(*)::BIGINT AS records FROM c_records GROUP BY doc_id"
)

CUT_BODY_AT_TAB_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, text FROM s_docs"
SPLIT_SENTENCES_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, pos, sentence FROM s_split"
DROP_WORDLESS_SENTENCES_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, pos, sentence FROM s_candidates"
DISTINCT_SENTENCE_TERMS_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, pos, term FROM s_terms"
LOOKUP_TERM_WEIGHTS_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, pos, term, tfidf FROM s_weighted"
TOP_TERMS_PER_SENTENCE_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, pos, rank::INTEGER AS rank, term, tfidf FROM s_top_terms"
SENTENCE_SCORES_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, pos, sentence, score FROM s_scored"
DEDUPE_SENTENCES_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, pos, sentence, score FROM s_deduped"
TOP_SENTENCES_PER_DOCUMENT_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, rank::INTEGER AS rank, pos, sentence, score FROM s_top"
RESTORE_SENTENCE_ORDER_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, ord, pos, sentence FROM s_ordered"
ASSEMBLE_SUMMARIES_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, summary FROM s_assembled"
CANONICAL_DOC_IDS_SQL = _CORPUS_SUMMARY + "\nSELECT doc_id, summary FROM s_summaries"
SUMMARIZE_CORPUS_SQL = CANONICAL_DOC_IDS_SQL

KEYED_CORPUS_SUMMARIES_SQL = (
    _CORPUS_SUMMARY
    + r"""
SELECT doc_id AS doc_key, TRY_CAST(doc_id AS BIGINT) AS doc_id, summary FROM s_assembled
WHERE regexp_matches(doc_id, '^[+-]?[0-9]+$') AND TRY_CAST(doc_id AS BIGINT) IS NOT NULL"""
)

KEY_PHRASES_SQL = (
    "WITH "
    + _corpus("corpus_lines", "c")
    + rf""",
sentences AS (SELECT unnest(string_split(text, '. ')) AS sentence FROM c_records),
words AS (SELECT {_tokens_expr('sentence')} AS w FROM sentences),
pairs AS (
  SELECT p[1] AS first, p[2] AS second, count(*) AS freq
  FROM (SELECT unnest(list_transform(range(1, len(w)), lambda i: [w[i], w[i + 1]])) AS p FROM words) GROUP BY ALL
),
cells AS (
  SELECT first, second, freq, freq::DOUBLE AS k, sum(freq) OVER (PARTITION BY first)::DOUBLE AS a,
    sum(freq) OVER (PARTITION BY second)::DOUBLE AS b, sum(freq) OVER ()::DOUBLE AS n
  FROM pairs
),
scored AS (
  SELECT first, second, freq, k > a * b / n AS above, 2 * (
    k * ln(k * n / (a * b))
    + CASE WHEN a > k THEN (a - k) * ln((a - k) * n / (a * (n - b))) ELSE 0 END
    + CASE WHEN b > k THEN (b - k) * ln((b - k) * n / ((n - a) * b)) ELSE 0 END
    + CASE WHEN n - a - b + k > 0 THEN (n - a - b + k) * ln((n - a - b + k) * n / ((n - a) * (n - b))) ELSE 0 END
  ) AS score
  FROM cells
)
SELECT first, second, freq, score FROM scored WHERE freq >= 5 AND above AND score >= 10.83"""
)

SEARCH_DOCUMENTS_SQL = (
    _WEIGHTED
    + ",\n"
    + _corpus("sample_lines", "p")
    + rf""",
queries AS (SELECT DISTINCT title AS query FROM p_records),
query_terms AS (SELECT DISTINCT query, unnest({_tokens_expr('query')}) AS term FROM queries),
scored AS (
  SELECT query, doc_id, round(sum(tfidf), 9) AS score, count(*)::INTEGER AS matched
  FROM query_terms JOIN weights USING (term) GROUP BY query, doc_id
)
SELECT query, rank::INTEGER AS rank, doc_id, score, matched FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id) AS rank FROM scored
) WHERE rank <= 10"""
)

RELATED_DOCUMENTS_SQL = (
    _WEIGHTED
    + ",\n"
    + _corpus("sample_lines", "p")
    + _tokens("p")
    + r""",
p_counts AS (SELECT path, "offset", doc_id, term, count(*) AS freq FROM p_tokens GROUP BY ALL),
p_vectors AS (
  SELECT path, "offset", doc_id, term, (0.5 + 0.5 * freq / max(freq) OVER (PARTITION BY path, "offset")) * idf AS weight
  FROM p_counts LEFT JOIN idf USING (term)
),
p_lengths AS (SELECT path, "offset", sqrt(sum(weight * weight)) AS own_length FROM p_vectors GROUP BY ALL),
lengths AS (SELECT doc_id AS related_id, sqrt(sum(tfidf * tfidf)) AS length FROM weights GROUP BY ALL),
products AS (
  SELECT path, "offset", p.doc_id, w.doc_id AS related_id, sum(weight * tfidf) AS product
  FROM p_vectors p JOIN weights w ON p.term = w.term AND p.doc_id <> w.doc_id WHERE weight * tfidf > 0 GROUP BY ALL
),
similarities AS (
  SELECT path, "offset", doc_id, related_id, round(product / own_length / length, 9) AS similarity
  FROM products JOIN p_lengths USING (path, "offset") JOIN lengths USING (related_id)
)
SELECT path, "offset", doc_id, rank::INTEGER AS rank, related_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY path, "offset" ORDER BY similarity DESC, related_id) AS rank
  FROM similarities WHERE similarity > 0
) WHERE rank <= 10"""
)

SUMMARIZE_CORPUS_WHOLE_BODY_SQL = (
    _WEIGHTED
    + """,
c_resolved AS (SELECT doc_id, max(text) AS text FROM c_records GROUP BY doc_id)"""
    + _summary_steps("c_resolved", "weights", cut_tab=False)
    + "\nSELECT doc_id, summary FROM s_summaries"
)

SUMMARIZE_WITH_WEIGHTS_SQL = _SAMPLE_SUMMARY + "\nSELECT doc_id, summary FROM s_summaries"

SUMMARY_LINES_SQL = _SAMPLE_SUMMARY + "\nSELECT doc_id::VARCHAR || chr(9) || summary AS line FROM s_summaries"

WEIGHT_FULL_SUMMARIZE_SAMPLE_SQL = (
    _WEIGHTED
    + ",\n"
    + _corpus("sample_lines", "s0")
    + """,
s0_resolved AS (SELECT doc_id, max(text) AS text FROM s0_records GROUP BY doc_id)"""
    + _summary_steps("s0_resolved", "weights", integer_ids=True)
    + "\nSELECT doc_id, summary FROM s_summaries"
)


INGEST_CORPUS_TABLE_SQL = (
    "WITH "
    + _corpus("corpus_lines", "c")
    + r""",
times AS (SELECT DISTINCT path, "offset", modified_at FROM corpus_lines)
SELECT path, "offset", status,
  CASE WHEN status = 'record' THEN title END AS title,
  CASE WHEN status = 'record' THEN doc_id END AS doc_id,
  CASE WHEN status = 'record' THEN text END AS text,
  CASE WHEN status = 'record' AND regexp_matches(doc_id, '^[+-]?[0-9]+$') THEN TRY_CAST(doc_id AS BIGINT) END AS id_value,
  strptime(regexp_extract(path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d')::DATE AS day,
  modified_at
FROM c_classified JOIN times USING (path, "offset")"""
)

INGEST_WEIGHT_TABLE_SQL = (
    "WITH "
    + _supplied("w")
    + """
SELECT path, "offset", status,
  CASE WHEN status = 'weight' THEN doc_id END AS doc_id,
  CASE WHEN status = 'weight' THEN term END AS term,
  CASE WHEN status = 'weight' THEN v END AS tfidf,
  CASE WHEN status = 'weight' THEN count(*) OVER (PARTITION BY status, doc_id, term) END AS duplicates
FROM w_classified"""
)

UPSERT_SUMMARIES_SQL = (
    _SAMPLE_SUMMARY
    + """
SELECT doc_id AS doc_key, TRY_CAST(doc_id AS BIGINT) AS doc_id, summary FROM s_assembled
WHERE regexp_matches(doc_id, '^[+-]?[0-9]+$') AND TRY_CAST(doc_id AS BIGINT) IS NOT NULL"""
)


STREAM_DAILY_INTAKE_SQL = (
    "WITH "
    + _corpus("corpus_lines", "c")
    + r""",
files AS (
  SELECT path, min(modified_at) AS modified_at,
    strptime(regexp_extract(path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d')::DATE AS day
  FROM corpus_lines GROUP BY path
),
flagged AS (SELECT *, modified_at >= (day + INTERVAL 3 DAY) AS late FROM files),
on_time AS (SELECT r.doc_id, f.day, f.path FROM c_records r JOIN flagged f USING (path) WHERE NOT f.late)
SELECT f.day,
  count(DISTINCT f.path) FILTER (WHERE NOT f.late)::BIGINT AS files,
  coalesce((SELECT count(*) FROM on_time o WHERE o.day = f.day), 0)::BIGINT AS records,
  coalesce((SELECT count(DISTINCT doc_id) FROM on_time o WHERE o.day = f.day), 0)::BIGINT AS ids,
  count(DISTINCT f.path) FILTER (WHERE f.late)::BIGINT AS late_files
FROM flagged f GROUP BY f.day"""
)


SUMMARY_COVERAGE_SQL = (
    _CORPUS_SUMMARY
    + f""",
chosen_terms AS (SELECT DISTINCT doc_id, unnest({_tokens_expr('sentence')}) AS term FROM s_top),
doc_terms AS (SELECT doc_id, term, tfidf FROM weights WHERE doc_id IN (SELECT doc_id FROM s_top))
SELECT d.doc_id, count(*)::BIGINT AS terms, count(c.term)::BIGINT AS covered,
  count(c.term)::DOUBLE / count(*)::DOUBLE AS term_share,
  CASE WHEN sum(d.tfidf) > 0 THEN sum(CASE WHEN c.term IS NOT NULL THEN d.tfidf ELSE 0.0 END) / sum(d.tfidf) END AS weight_share
FROM doc_terms d LEFT JOIN chosen_terms c USING (doc_id, term) GROUP BY d.doc_id"""
)


WEIGHT_DRIFT_SQL = (
    CORPUS_TOKENS_SQL
    + """,
files AS (SELECT path, min(modified_at) < TIMESTAMP '2026-04-01 00:00:00' AS old FROM corpus_lines GROUP BY path),
sizes AS (SELECT count(*) AS n, count(*) FILTER (WHERE old) AS n_old FROM c_records JOIN files USING (path)),
per_term AS (
  SELECT term, count(DISTINCT doc_id) FILTER (WHERE old) AS df_old, count(DISTINCT doc_id) AS df
  FROM c_tokens JOIN files USING (path) GROUP BY term
),
idfs AS (
  SELECT term, df_old, df, CASE WHEN df_old > 0 THEN log10(n_old / df_old) END AS old_idf, log10(n / df) AS new_idf
  FROM per_term, sizes
)
SELECT term, df_old AS old_doc_freq, df AS new_doc_freq, old_idf, new_idf, new_idf - old_idf AS drift FROM idfs"""
)


def expected_sql() -> dict[str, str]:
    """Query name to the SQL stating its expected result, where SQL can state it exactly."""
    return {
        "read_corpus": READ_CORPUS_SQL,
        "drop_blank_lines": DROP_BLANK_LINES_SQL,
        "drop_bodyless_records": DROP_BODYLESS_RECORDS_SQL,
        "tokenize_corpus": TOKENIZE_CORPUS_SQL,
        "term_counts": TERM_COUNTS_SQL,
        "max_term_frequency": MAX_TERM_FREQUENCY_SQL,
        "augmented_tf": AUGMENTED_TF_SQL,
        "document_count": DOCUMENT_COUNT_SQL,
        "document_frequency": DOCUMENT_FREQUENCY_SQL,
        "attach_corpus_size": ATTACH_CORPUS_SIZE_SQL,
        "inverse_document_frequency": INVERSE_DOCUMENT_FREQUENCY_SQL,
        "tfidf_weights": TFIDF_WEIGHTS_SQL,
        "build_tfidf_index": CORPUS_WEIGHTS_SQL,
        "sorted_output": SORTED_WEIGHTS_SQL,
        "top_terms_per_document": TOP_TERMS_PER_DOCUMENT_SQL,
        "best_documents_per_term": BEST_DOCUMENTS_PER_TERM_SQL,
        "corpus_profile": CORPUS_PROFILE_SQL,
        "malformed_line_report": MALFORMED_LINE_REPORT_SQL,
        "repeated_doc_ids": REPEATED_DOC_IDS_SQL,
        "id_collisions": ID_COLLISIONS_SQL,
        "document_profile": DOCUMENT_PROFILE_SQL,
        "read_term_table": READ_TERM_TABLE_SQL,
        "weight_table_audit": WEIGHT_TABLE_AUDIT_SQL,
        "documents_without_weights": DOCUMENTS_WITHOUT_WEIGHTS_SQL,
        "orphan_weights": ORPHAN_WEIGHTS_SQL,
        "join_documents_weights": JOIN_DOCUMENTS_WEIGHTS_SQL,
        "resolve_duplicate_keys": RESOLVE_DUPLICATE_KEYS_SQL,
        "cut_body_at_tab": CUT_BODY_AT_TAB_SQL,
        "split_sentences": SPLIT_SENTENCES_SQL,
        "drop_wordless_sentences": DROP_WORDLESS_SENTENCES_SQL,
        "distinct_sentence_terms": DISTINCT_SENTENCE_TERMS_SQL,
        "lookup_term_weights": LOOKUP_TERM_WEIGHTS_SQL,
        "top_terms_per_sentence": TOP_TERMS_PER_SENTENCE_SQL,
        "sentence_scores": SENTENCE_SCORES_SQL,
        "dedupe_sentences": DEDUPE_SENTENCES_SQL,
        "top_sentences_per_document": TOP_SENTENCES_PER_DOCUMENT_SQL,
        "restore_sentence_order": RESTORE_SENTENCE_ORDER_SQL,
        "assemble_summaries": ASSEMBLE_SUMMARIES_SQL,
        "canonical_doc_ids": CANONICAL_DOC_IDS_SQL,
        "summarize_with_weights": SUMMARIZE_WITH_WEIGHTS_SQL,
        "summarize_corpus": SUMMARIZE_CORPUS_SQL,
        "summarize_corpus_whole_body": SUMMARIZE_CORPUS_WHOLE_BODY_SQL,
        "weight_full_summarize_sample": WEIGHT_FULL_SUMMARIZE_SAMPLE_SQL,
        "write_summaries": SUMMARY_LINES_SQL,
        "ingest_corpus_table": INGEST_CORPUS_TABLE_SQL,
        "ingest_weight_table": INGEST_WEIGHT_TABLE_SQL,
        "upsert_summaries": UPSERT_SUMMARIES_SQL,
        "resume_weighting_after_stop": CORPUS_WEIGHTS_SQL,
        "key_phrases": KEY_PHRASES_SQL,
        "summary_coverage": SUMMARY_COVERAGE_SQL,
        "weight_drift": WEIGHT_DRIFT_SQL,
    }
