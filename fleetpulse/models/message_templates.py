"""Template mining for error messages, so that errors differing only in names and values are counted together.

Obvious literals, such as quoted names and numbers, are masked by regex. Other variables are inferred from n-gram
frequencies: within one error number, a template's constant words recur in the same bigrams in all its variants,
while substituted names form rare bigrams. Each message is therefore split at its rare bigrams, and a segment
whose words are all less frequent than the message's median word is also replaced with a placeholder.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lower

from fleetpulse.cluster import checkpoint
from fleetpulse.functions.text import literal

PLACEHOLDER = "<*>"

# A bigram is rare if its message's median word support exceeds the bigram's own support by more than this factor.
RARITY_FACTOR = 4

# Quoted and bracketed names, GUIDs, hex values, dotted names and numbers.
_LITERAL_PATTERN = "|".join(
    (
        r"(?<!\w)N?(?:'[^']*+')++(?!\w)",
        r'"[^"]*+"',
        r"\[[^\[\]]*+\]",
        r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b",
        r"\b0x\p{XDigit}++\b",
        r"\b\w++(?:[.\\]\w++)++",
        r"(?<!\w)-?\d++(?:[.,:]\d++)*+\b",
    )
)
_REPEATED_PHRASE = r"(?<!\S)((?:\S++ ){1,6}?)\1{2,}+"
_ADJACENT_PLACEHOLDERS = r"<\*>(?:[ .]<\*>)++"


def _normalise_message(message: str) -> str:
    """Build a SQL expression that masks literals, normalises whitespace and collapses repeated phrases in ``message``."""
    masked = f"regexp_replace({message}, {literal('(?U)' + _LITERAL_PATTERN)}, '{PLACEHOLDER}')"
    single_spaced = rf"regexp_replace({masked} || ' ', r'\s+', ' ')"
    return (
        f"trim(regexp_replace({single_spaced}, {literal(_REPEATED_PHRASE)}, '$1... '))"
    )


def _with_ngrams(normalised_messages: DataFrame) -> DataFrame:
    """Tokenise each ``shape`` into ``words`` and ``grams``. Word i is gram 2i + 1, between its two bigrams."""
    stems = "transform(words, word -> lower(trim(BOTH '.,;:!?()' FROM word)))"
    ngrams = """array('^ ' || stems[0]) || flatten(transform(stems,
        (stem, i) -> array(stem, stem || ' ' || coalesce(get(stems, i + 1), '$'))))"""
    return (
        normalised_messages.selectExpr(
            "*", "coalesce(error_number, -1) AS family", "split(shape, ' ') AS words"
        )
        .selectExpr("*", f"{stems} AS stems")
        .selectExpr(
            "*",
            f"{ngrams} AS grams",
            "sha2(concat_ws(' ', error_number) || ' ' || shape, 256) AS shape_id",
        )
    )


def with_template(normalised_messages: DataFrame) -> DataFrame:
    """Add a ``template`` for each distinct normalised message (``shape``), given its ``error_number`` and ``messages`` count."""
    tokenised = _with_ngrams(checkpoint(normalised_messages))
    ngram_support = checkpoint(
        tokenised.selectExpr(
            "family", "messages", "explode(array_distinct(grams)) AS gram"
        )
        .groupBy("family", "gram")
        .agg(expr("sum(messages) AS support"))
    )
    is_word = rf"place % 2 = 1 AND gram RLIKE r'\p{{L}}' AND NOT contains(gram, '{PLACEHOLDER}')"
    support_stats = (
        tokenised.selectExpr("shape_id", "family", "posexplode(grams) AS (place, gram)")
        .join(ngram_support, ["family", "gram"])
        .groupBy("shape_id")
        .agg(
            expr(f"median(support) FILTER (WHERE {is_word}) AS typical"),
            expr(
                "sort_array(collect_list(struct(place, support))).support AS supports"
            ),
        )
    )

    def is_rare_bigram_before(word_index: str) -> str:
        return f"supports[2 * {word_index}] * {RARITY_FACTOR} < typical"

    split_points = f"filter(sequence(1, array_size(words)), i -> i = array_size(words) OR {is_rare_bigram_before('i')})"
    is_variable = f"""{is_rare_bigram_before("start")} AND {is_rare_bigram_before("stop")}
        AND forall(sequence(start, stop - 1), i -> supports[2 * i + 1] < typical)"""
    segments = f"""zip_with(array(0) || array_remove(cuts, array_size(words)), cuts, (start, stop) -> IF({is_variable},
        '{PLACEHOLDER}' || regexp_extract(words[stop - 1], '[.,;:!?]?$', 0),
        array_join(slice(words, start + 1, stop - start), ' ')))"""
    template = f"regexp_replace(array_join({segments}, ' '), {literal(_ADJACENT_PLACEHOLDERS)}, '{PLACEHOLDER}')"
    return (
        tokenised.join(support_stats, "shape_id", "left")
        .selectExpr("*", f"{split_points} AS cuts")
        .selectExpr(*normalised_messages.columns, f"{template} AS template")
    )


def _merge_message_counts(grouped: GroupedData, *example_columns: str) -> DataFrame:
    """Aggregate message counts per group, taking ``example_columns`` from the most frequent message."""
    return grouped.agg(
        expr("count(*) AS merged_rows"),
        expr("sum(errors) AS errors"),
        expr("sum(messages) AS messages"),
        expr("min(first_time) AS first_time"),
        expr("max(last_time) AS last_time"),
        expr(f"min(struct(example_rank, {', '.join(example_columns)})) AS commonest"),
    ).selectExpr("* EXCEPT (commonest)", "commonest.*")


def count_by_template(errors: DataFrame) -> DataFrame:
    """Count errors and distinct messages per error number and template, with the most frequent message as an example.

    Templates are grouped case-insensitively. Errors without a message have a null template.
    """
    message_counts = errors.groupBy("error_number", expr("message AS example")).agg(
        expr("count(*) AS errors"),
        expr("min(event_time) AS first_time"),
        expr("max(event_time) AS last_time"),
    )
    normalised = message_counts.selectExpr(
        "*",
        f"{_normalise_message('example')} AS shape",
        "bigint(example IS NOT NULL) AS messages",
        "-errors AS example_rank",
    )
    templated = with_template(
        _merge_message_counts(normalised.groupBy("error_number", "shape"), "example")
    )
    merged = _merge_message_counts(
        templated.groupBy("error_number", lower("template")),
        "example",
        "template",
        "shape",
    )
    # Fall back to the normalised message if a template matches only one: its inferred placeholders would just hide words.
    validated = merged.withColumn(
        "template", expr("IF(merged_rows > 1, template, shape)")
    )
    return _merge_message_counts(
        validated.groupBy("error_number", lower("template")), "example", "template"
    ).selectExpr(
        "template",
        "error_number",
        "errors",
        "messages",
        "first_time",
        "last_time",
        "example",
    )
