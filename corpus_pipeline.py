"""Pipeline from raw corpus to training sequences: language filter, quality filter, near-deduplication, then packing.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory. The two classifiers are
trained on the labelled rows in that directory and applied to every input document. Empty input produces empty output
at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.cluster import new_scratch_path
from fleetpulse.llm import language, quality, queries, simhash


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, or whose text is null or contains no letters.

    The full text is classified. Duplicate rows are kept or dropped together, and all columns pass through unchanged.
    """
    return language.keep_known_languages(
        docs, queries.train_corpus_language_model(spark, sf_dir)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression-based classifier scores as low quality, or whose text is null or blank.

    The full text is classified. Duplicate rows are kept or dropped together, and all columns pass through unchanged.
    """
    return quality.keep_good_documents(
        docs, queries.train_corpus_quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Texts with no words form one group, identical rows collapse to one, and all columns pass through unchanged.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and split them into sequences with power-of-two lengths.

    Null or empty text yields only the end token, duplicate rows are packed separately, and other columns are ignored.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and read back, so
    losing an executor never recomputes an earlier stage.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
