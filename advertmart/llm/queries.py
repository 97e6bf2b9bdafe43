"""Queries that run each corpus operator with production settings on the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmart.llm.collocations import find_collocations, strongest_collocations
from advertmart.llm.corpus import read_corpus, text_bytes
from advertmart.llm.decontamination import find_contamination
from advertmart.llm.main_text import extract_main_text, train_extractor
from advertmart.llm.near_duplicates import near_duplicate_classes
from advertmart.llm.packing import tokenize_and_split, pack_pieces
from advertmart.llm.page_layouts import generate_labelled_pages
from advertmart.llm.personal_data import replace_personal_data
from advertmart.llm.quality import evaluate_quality, learn_quality_rules
from advertmart.llm.repeats import remove_duplicate_substrings
from advertmart.llm.sharding import assign_shards, record_size
from advertmart.llm.token_counts import count_tokens
from advertmart.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from advertmart.llm.top_k_search import quantise, top_k_by_inner_product
from advertmart.llm.vocabulary import resolve_tokenizer_path
from advertmart.scratch import new_temp_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
STORED_END_ID = 1
PACKED_END_ID = 0
SHARDS = 40
VECTOR_SCALE = 256
QUERY_ID_INTERVAL = 50
NEIGHBOURS = 5
PHRASES_PER_LANG = 2000

SURROGATE_KEY_SETTING = "spark.advertmart.surrogates.secret"
EXAMPLE_SURROGATE_KEY = "an example key that everyone knows"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret. Set your own before publishing a corpus."""
    return spark.conf.get(SURROGATE_KEY_SETTING, EXAMPLE_SURROGATE_KEY)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and detected entity count."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those over ``TOKEN_LIMIT``."""
    docs = read_corpus(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
items AS (SELECT *, least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest([{'first': i, 'phrase': array_to_string(
        words[i:i + width - 1], ' ')} FOR i IN range(1, len(words) - width + 2)], max_depth := 2)
    FROM (SELECT * FROM items UNION ALL
          SELECT * FROM texts, (SELECT DISTINCT width FROM items) WHERE NOT is_item)),
hits AS (
    SELECT d.id, w.id::VARCHAR AS item, unnest(range(d.first, d.first + d.width)) AS place
    FROM windows d JOIN windows w USING (phrase) WHERE w.is_item AND NOT d.is_item)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id"""


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    docs = read_corpus(spark, data_dir, "documents")
    return near_duplicate_classes(docs).select("doc_id", "class_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of ``SHARDS`` shards of nearly equal byte size."""
    sizes = read_corpus(spark, data_dir, "documents").select(
        "doc_id", record_size().alias("size"), F.crc32(text_bytes()).alias("text_crc32")
    )
    return assign_shards(
        sizes, SHARDS, F.col("size"), ["doc_id", "text_crc32"]
    ).selectExpr(
        *sizes.columns, "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


BALANCED_SHARDS_SQL = f"""
WITH sizes AS (SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents),
placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id NULLS FIRST) - size) * {SHARDS}
        // (2 * sum(size) OVER ()))::INT AS shard
    FROM sizes)
SELECT doc_id, size, 'bytes' AS law, shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id NULLS FIRST) - 1 AS slot
FROM placed"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split tokenized documents into pieces and assign each a position in a training sequence."""
    docs = read_corpus(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, PACKED_END_ID, with_ids=False)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics and a digest of the remaining text per document."""
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from ``pages`` using a model trained on the library's own layouts."""
    model = train_extractor(generate_labelled_pages(spark))
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"), model)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and quality verdict under rules learned from ``labels``."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, learn_quality_rules(docs, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def token_file_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the token ids of all documents as ORC and return a manifest of the files' contents."""
    docs = read_corpus(spark, data_dir, "documents")
    output_dir = new_temp_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    write_token_files(docs, output_dir, tokenizer_path, STORED_END_ID)
    return build_token_manifest(read_token_files(spark, output_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-k other vectors by inner product for ids divisible by ``QUERY_ID_INTERVAL``."""
    vector = quantise(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k_by_inner_product(
        vectors.filter(vectors.vec_id % QUERY_ID_INTERVAL == 0), vectors, NEIGHBOURS
    )


NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % {QUERY_ID_INTERVAL} = 0 AND v.vec_id != q.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= {NEIGHBOURS}"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ``PHRASES_PER_LANG`` collocations per language by association score."""
    collocations = find_collocations(read_corpus(spark, data_dir, "documents"))
    return strongest_collocations(collocations, PHRASES_PER_LANG)


TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
counts AS (
    SELECT lang, words, count(*) AS a
    FROM (SELECT lang, unnest([words[i:i + w] FOR i IN range(1, len(words) - w + 1)]) AS words
          FROM pieces, range(4) AS widths (w))
    GROUP BY ALL),
candidates AS (FROM counts WHERE len(words) > 1 AND a >= 30),
inner_parts AS (
    SELECT lang, words[i:j] AS words, max(a) AS around
    FROM candidates, range(1, 5) AS s (i), range(1, 5) AS e (j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY ALL),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, l.a AS l, r.a AS r,
        (2000000::HUGEINT * c.a // (l.a + r.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut
          FROM candidates LEFT JOIN inner_parts USING (lang, words)
          WHERE (100 * around >= 80 * a) IS NOT TRUE) c
    JOIN counts l ON l.lang = c.lang AND l.words = c.words[:cut]
    JOIN counts r ON r.lang = c.lang AND r.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= {PHRASES_PER_LANG}"""
