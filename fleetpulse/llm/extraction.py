"""Main text extraction for web pages, using a CRF to label each leaf block as main content or boilerplate."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from fleetpulse.llm.batches import map_batches, with_arrow_columns
from fleetpulse.llm.columns import text_or_empty
from fleetpulse.llm.crf import ChainCrf
from fleetpulse.llm.page_blocks import Page
from fleetpulse.llm.page_features import extract_block_features
from fleetpulse.llm.page_layouts import example_page

# Training pages are split into sequences of at most this many blocks.
BLOCKS_PER_SEQUENCE = 128

_MAIN_CONTENT_FEATURES = frozenset(
    f"{prefix}:<{tag}>" for prefix in ("in", "wrapper") for tag in ("article", "main")
)


def extract_main_text(pages_df: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``text`` column with the main content blocks of the full ``html``, one per line in page order.

    Character references are decoded, and whitespace and line breaks within a block collapse to one space. Scripts,
    styles, controls and hidden elements are skipped. A page that is null, empty or has no main content gives an empty
    string. Rows are processed independently, without truncation, deduplication or a shuffle. An existing ``text``
    column is replaced, and empty input gives an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        texts, score_cache = [], {}
        for page in map(Page, html_batch.to_pylist()):
            labels = model.decode(extract_block_features(page), score_cache)
            texts.append(
                "\n".join(
                    block.text for block, is_main in zip(page.blocks, labels) if is_main
                )
            )
        return [texts]

    return with_arrow_columns(
        pages_df, extract_batch, text_or_empty("html"), "text string"
    )


def train_extractor(labelled_df: DataFrame, *, max_chains: int = 4000) -> ChainCrf:
    """Train the extractor on pages with ``html`` and ground-truth ``text`` containing one main block per line.

    Executors convert the pages to feature sequences, and the model is fitted on a hash-based sample of at most
    ``max_chains`` sequences. If there are no labelled blocks, the model extracts nothing.
    """

    def build_sequences(html_batch: pa.Array, texts: pa.Array) -> list:
        features, labels = [], []
        for page, text in zip(map(Page, html_batch.to_pylist()), texts.to_pylist()):
            main_lines, feature_strings = set(text.split("\n")), [
                " ".join(names) for names in extract_block_features(page)
            ]
            for start in range(0, len(feature_strings), BLOCKS_PER_SEQUENCE):
                features.append(feature_strings[start : start + BLOCKS_PER_SEQUENCE])
                labels.append(
                    [
                        int(block.text in main_lines)
                        for block in page.blocks[start : start + BLOCKS_PER_SEQUENCE]
                    ]
                )
        return [features, labels]

    training_df = labelled_df.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    rows = (
        map_batches(
            training_df, build_sequences, "features array<string>, labels array<int>"
        )
        .orderBy(xxhash64("features", "labels"))
        .limit(max_chains)
        .collect()
    )
    parsed_features = {
        feature_string: tuple(feature_string.split())
        for row in rows
        for feature_string in row.features
    }
    return ChainCrf.fit(
        [
            [parsed_features[feature_string] for feature_string in row.features]
            for row in rows
        ],
        [row.labels for row in rows],
        2,
    )


def label_by_markup(pages_df: DataFrame, *, max_pages: int = 300) -> DataFrame:
    """Derive training labels from semantic HTML for a sample of an unlabelled crawl.

    Samples the pages with the ``max_pages`` lowest ``page_id`` hashes. A block is main content if it is inside an
    ``article`` or ``main`` element and outside any element named as a menu, advert, comment or similar. Pages with no
    such blocks are dropped.
    """

    def label_batch(html_batch: pa.Array) -> list:
        texts = []
        for page in map(Page, html_batch.to_pylist()):
            blocks_with_features = zip(page.blocks, extract_block_features(page))
            texts.append(
                "\n".join(
                    b.text
                    for b, features in blocks_with_features
                    if _MAIN_CONTENT_FEATURES & {*features} and "aside" not in features
                )
            )
        return [texts]

    sample_ids_df = (
        pages_df.select("page_id").orderBy(xxhash64("page_id")).limit(max_pages)
    )
    sample_df = pages_df.select("page_id", "html").join(
        broadcast(sample_ids_df), "page_id", "left_semi"
    )
    deduplicated_df = (
        sample_df.groupBy("page_id")
        .agg(F.min(text_or_empty("html")).alias("html"))
        .select("html")
    )
    return with_arrow_columns(
        deduplicated_df, label_batch, col("html"), "text string"
    ).where("text != ''")


def generate_synthetic_pages(
    spark: SparkSession, count: int = 2000, first: int = 0
) -> DataFrame:
    """Generate training pages (``html``, ``text``) in varied layouts so that the model generalises to unseen sites."""

    def generate_batch(seeds: pa.Array) -> list:
        return list(zip(*map(example_page, seeds.to_pylist())))

    return map_batches(
        spark.range(first, first + count), generate_batch, "html string, text string"
    )
