"""Predefined corpus queries. Each takes a SparkSession and a directory of ``<table>.parquet`` files or directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, length, sha2, size

from luxfield.llm.crf import LinearChainCRF
from luxfield.llm.decontamination import flag_contaminated
from luxfield.llm.exact_dedup import find_exact_duplicates
from luxfield.llm.jaccard_join import find_near_duplicate_groups
from luxfield.llm.page_differencing import extract_main_text
from luxfield.llm.piece_lattice import decode, encode
from luxfield.llm.piece_model import PieceModel
from luxfield.llm.quality import MIN_QUALITY_SCORE, quality_score, train_quality_model
from luxfield.llm.substring_dedup import remove_repeated_passages
from luxfield.llm.suffix_dedup import remove_repeated_bytes
from luxfield.llm.texts import select_id_and_text
from luxfield.llm.vocabularies import vocabulary_path
from luxfield.session import configure

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Independent DuckDB reference implementations of ``exact_dedup``, ``substring_dedup`` and ``jaccard_join``.
EXACT_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
contents AS (
    SELECT doc_id, length(text) AS size, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS content FROM texts
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM contents
"""
SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, len(words) AS size, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
starts AS (
    SELECT *, place + 19 <= size AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_later
    FROM passages
),
judged AS (SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM starts)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
JACCARD_JOIN_SQL = r"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
words AS (SELECT doc_id, len(words) AS size, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR place + 4 <= size
),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sets a JOIN sets b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles, min(one) AS component_id
FROM reached
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages, returning each document's word counts and a hash of the rest."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20, single_spaced=True
    )
    # ``format_string`` decodes the text, so invalid UTF-8 bytes are hashed as replacement characters.
    decoded = format_string("%s", "text")
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(decoded, 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings, returning each document's byte counts and a hash of the rest."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=400
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = build_quality_model(spark, data_dir)
    scored = docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matching items."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check whether its token ids decode to the original text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``token_ids``, ``n_tokens``, ``decoded_sha256`` and a ``round_trip`` flag."""
    model = PieceModel.load(vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = encode(
        select_id_and_text(docs).withColumn("digest", sha2("text", 256)),
        model,
        keep=["doc_id", "digest"],
    )
    decoded = encoded.withColumn(
        "decoded_sha256", sha2(decode("token_ids", model), 256)
    )
    return decoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "decoded_sha256",
        (col("decoded_sha256") == col("digest")).alias("round_trip"),
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    return train_quality_model(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
