"""Queries that run each operator over a full corpus table with production settings.

A corpus folder contains ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``, each stored as
``<table>.parquet``. Results are compact reports in which long outputs are replaced by digests. Model training excludes
a held-out fold, which is flagged in the result for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from fleetpulse.llm import (
    bpe,
    chat,
    extraction,
    impact_search,
    language,
    likelihood,
    packing,
    quality,
    simhash,
    vantage_search,
)
from fleetpulse.llm.columns import token_count
from fleetpulse.llm.lattice import Vocabulary

SEQUENCE_LENGTH, END_OF_DOCUMENT = 2048, 1
MIN_QUALITY = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
PRUNING_FACTOR = 5.0

# Brute-force reference queries in DuckDB SQL, for validating results on data that fits on one machine.
HIGHEST_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

# Reproduces ``document_likelihoods`` except for the model score. DuckDB has no CRC-32, so it is computed bit by bit.
WORD_COUNT_SCORES_SQL = r"""
WITH folded AS (
    SELECT doc_id, coalesce(text, '') AS text, xor(4294967295, list_reduce(
        [4294967295]
            || flatten([[ascii(digit) >> place FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, bits: xor(crc >> 1, (xor(crc, bits) & 1) * 3988292384))) % 5 = 1 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') || ['']
    ) AS token
    FROM folded
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def compute_chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.INSTRUCT_TEMPLATE, **options
) -> DataFrame:
    """Format conversations, parse the turns and loss mask back out, and summarize them as counts and digests.

    SHA-256 needs the full text, so long conversations that were split into parts are reassembled. Only those
    conversations incur another shuffle.
    """
    parts = chat.format_conversations(turns, template, **options).select(
        "conv_id",
        "part",
        "section",
        "is_whole",
        chat.parse_turns(col("formatted"), template).alias("turns"),
        chat.extract_loss_text(col("formatted"), col("loss_spans"), template).alias(
            "learned"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    sorted_parts = sort_array(
        collect_list(struct("part", "section", "turns", "learned"))
    )
    reassembled = (
        parts.where("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            flatten(sorted_parts["turns"]).alias("turns"),
            array_join(sorted_parts["learned"], "").alias("learned"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return reassembled.unionByName(
        parts.where("is_whole").drop("part", "section", "is_whole")
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build training sequences with their token ids. Each holds a single document chunk, so ``offset`` is always 0."""
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    tokenized = packing.tokenize(docs.select("doc_id", "text"), path, by_word=True)
    return packing.pack_sequences(
        tokenized, max_length=SEQUENCE_LENGTH, end_id=END_OF_DOCUMENT
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
        "ids",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the document chunk in each training sequence, with a checksum of its token ids."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_dir).drop(
        "ids"
    )


def document_likelihoods(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under the subword model and under a word-count baseline."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", in_fold(1, 5).alias("held_out")
    )
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return likelihood.score_documents(docs, vocabulary)


def bpe_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return bpe.round_trip(read_table(spark, folder, "documents"), codec).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_corpus_quality_model(
    spark: SparkSession, folder: str
) -> quality.QualityModel:
    """Train a quality model on the corpus labels, excluding the held-out fold."""
    labels = read_table(spark, folder, "labels").where(~in_fold(2, 4))
    return quality.train_quality_model(read_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    return quality.score_quality(
        read_table(spark, folder, "documents"),
        train_corpus_quality_model(spark, folder),
    ).select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def train_corpus_language_model(
    spark: SparkSession, folder: str
) -> language.LanguageModel:
    """Train a language identification model on the corpus documents, excluding the held-out fold."""
    return language.train_language_model(
        read_table(spark, folder, "documents").where(~in_fold(0, 5))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, confidence score and low-confidence rejection flag."""
    model = train_corpus_language_model(spark, folder)
    return language.identify_language(
        read_table(spark, folder, "documents"), model
    ).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_rejected").alias("rejected"),
    )


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, find the exact top 5 other embeddings by integer inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    return impact_search.top_inner_products(
        embeddings, embeddings.where("vec_id % 50 = 0"), k=5
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, factor: float = PRUNING_FACTOR
) -> DataFrame:
    """For every 100th embedding, find 10 approximate nearest neighbours using a tree search with relaxed pruning."""
    embeddings = read_table(spark, folder, "embeddings")
    return vantage_search.nearest_neighbours(
        embeddings, embeddings.where("vec_id % 100 = 0"), k=10, factor=factor
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = simhash.find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on markup-labelled pages and synthetic layouts."""
    pages = read_table(spark, folder, "pages")
    model = extraction.train_extractor(
        extraction.label_by_markup(pages).unionByName(
            extraction.generate_synthetic_pages(spark)
        )
    )
    return extraction.extract_main_text(pages, model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
