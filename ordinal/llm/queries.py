"""Queries that run the corpus operators on the full tables of a dataset folder, with DuckDB reference SQL where possible.

Vocabulary files are loaded from the directory set in the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

from datetime import UTC, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, expr, length, sha2

from ordinal.llm.bpe import Vocabulary, encode_and_decode
from ordinal.llm.embedding_dedup import find_similar_vectors
from ordinal.llm.language_id import identify_language, train_language_id
from ordinal.llm.lexical_search import TERM, search
from ordinal.llm.line_dedup import remove_boilerplate
from ordinal.llm.lm_scoring import score_texts, train_ppm, train_unigrams
from ordinal.llm.minhash_dedup import find_near_duplicates
from ordinal.llm.packing import pack_best_fit, tokenize_pieces
from ordinal.llm.quality_classifier import score_quality, train_quality_model
from ordinal.llm.quality_rules import apply_quality_rules
from ordinal.llm.substring_dedup import remove_repeated_passages
from ordinal.llm.text import WORD_PATTERN
from ordinal.llm.warc import read_records, resolve_revisits, write_warc
from ordinal.llm.word_cache import vocabulary_path
from ordinal.plans.staging import materialize, create_scratch_folder
from ordinal.sources.tables import load_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024
# Placeholder, because the pages table has no fetch timestamp.
CAPTURE_DATE = datetime(1970, 1, 1, tzinfo=UTC)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability, using `source` as the host and `lang` as the path."""
    docs = load_table(spark, folder, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    model = train_quality_model(docs, load_table(spark, folder, "labels"))
    scored = score_quality(docs, model, host="source", path="lang", keep_text=False)
    return scored.select(
        "doc_id", "quality", "kept", "evidence", "host_prior", "path_prior"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a neural network trained on the two thirds that are not `held_out`."""
    docs = _add_holdout_flag(
        load_table(spark, folder, "documents").select("doc_id", "text", "lang"), 3
    )
    model = train_language_id(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from each document."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs).select("doc_id", "text", "n_lines_removed")


LINE_DEDUP_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS doc, doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core
    FROM (SELECT doc, source, generate_subscripts(parts, 1) AS number, unnest(parts) AS line FROM docs)
),
boilerplate AS (SELECT core, true AS goes FROM lines WHERE core != '' GROUP BY 1 HAVING count(DISTINCT [source]) >= 10),
cleaned AS (
    SELECT doc, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text, count(goes) AS n
    FROM lines LEFT JOIN boilerplate USING (core) GROUP BY doc
)
SELECT doc_id, cleaned.text, coalesce(n, 0) AS n_lines_removed FROM docs LEFT JOIN cleaned USING (doc)
"""


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster, and whether it is the representative."""
    return find_similar_vectors(load_table(spark, folder, "embeddings"), threshold=0.95)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    vocabulary = Vocabulary.read(vocabulary_path(MULTILINGUAL_RANKS))
    return encode_and_decode(
        load_table(spark, folder, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token ID checksum."""
    chunks = tokenize_documents(load_table(spark, folder, "documents"))
    return pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokenize_pieces(
        docs, vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remaining words."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    remaining_words = (
        f"array_join(regexp_extract_all(coalesce(text, ''), r'{WORD_PATTERN}', 0), ' ')"
    )
    return remove_repeated_passages(docs, min_words=50).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({remaining_words}, 256) AS kept_sha256"
    )


SUBSTRING_DEDUP_SQL = f"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS parts FROM documents
),
words AS (SELECT doc, doc_id, len(parts) AS n, generate_subscripts(parts, 1) AS place, unnest(parts) AS word FROM docs),
windows AS (
    SELECT doc, doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= n
),
repeats AS (SELECT doc, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
covered AS (SELECT DISTINCT doc, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc, place) GROUP BY doc
)
SELECT doc_id, len(parts) AS n_words, len(parts) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
"""


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rule and its language and source thresholds."""
    docs = load_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(docs, keep_text=False).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models trained without the `held_out` rows."""
    docs = _add_holdout_flag(
        load_table(spark, folder, "documents").select("doc_id", "text"), 5
    )
    train_docs = docs.where("NOT held_out")
    unigram_model = train_unigrams(train_docs)
    return score_texts(
        docs, {"base": unigram_model, "ppm": train_ppm(train_docs)}
    ).selectExpr(
        "doc_id",
        "held_out",
        "base.n_units AS n_tokens",
        "base.n_known",
        f"{unigram_model.n_units}L AS train_tokens",
        "base.log_prob AS base_score",
        "ppm.log_prob AS score",
        "-ppm.log_prob * log2(10) / ppm.n_units AS bits_per_byte",
    )


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingle sets have a Jaccard similarity >= 0.85."""
    return find_near_duplicates(
        load_table(spark, folder, "documents"), shingle_words=3, threshold=0.85
    )


MINHASH_DEDUP_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc,
           unnest([array_to_string(words[k:k + 2], ' ') FOR k IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (SELECT doc, count(*) AS n FROM shingles GROUP BY doc),
links AS (
    SELECT a.doc, b.doc AS other
    FROM shingles a JOIN shingles b USING (shingle) JOIN sizes x ON x.doc = a.doc JOIN sizes y ON y.doc = b.doc
    GROUP BY a.doc, b.doc, x.n, y.n HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*))
),
reached(doc, other) AS (
    SELECT doc, doc FROM docs UNION SELECT reached.doc, links.other FROM reached JOIN links ON links.doc = reached.other
),
components AS (SELECT reached.doc, min(doc_id) AS component_id FROM reached JOIN docs ON docs.doc = other GROUP BY 1)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs LEFT JOIN sizes USING (doc) JOIN components USING (doc)
"""


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by integer-valued BM25 scores."""
    return search(
        load_table(spark, folder, "documents"),
        load_table(spark, folder, "benchmark"),
        k=20,
    )


LEXICAL_SEARCH_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, id, is_item,
           regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{TERM}') AS terms
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
),
terms AS (SELECT number, id, is_item, len(terms) AS n, unnest(terms) AS term FROM texts),
corpus AS (SELECT count(DISTINCT number) AS n_docs, count(*) AS n_terms FROM terms WHERE NOT is_item),
counts AS (SELECT number AS doc, id AS doc_id, n, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
impacts AS (
    SELECT doc, doc_id, term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
           * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * n_docs) // n_terms))) AS impact
    FROM counts, corpus
),
scores AS (
    SELECT number AS item, id AS item_id, doc, doc_id, sum(impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's record type, payload size and digest."""
    index = write_warc(
        load_table(spark, folder, "pages"),
        create_scratch_folder(spark, "warc"),
        CAPTURE_DATE,
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = materialize(
        read_records(index).withColumns(payload_cols).drop("payload", "url", "date")
    )
    return resolve_revisits(records, records, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
             min(page_id) OVER same AS first_id, payload_bytes >= 100 AND row_number() OVER same > 1 AS is_revisit
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
      WINDOW same AS (PARTITION BY payload ORDER BY page_id))
"""


def _add_holdout_flag(docs: DataFrame, n_folds: int) -> DataFrame:
    """Flag one of `n_folds` folds as `held_out`, based on the CRC32 of `doc_id`. Null IDs are never held out."""
    return docs.withColumn(
        "held_out", expr(f"crc32(binary(string(doc_id))) % {n_folds} <=> 1")
    )
