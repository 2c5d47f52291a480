"""Flag documents that are outliers for their language, using only Spark expressions.

Each document's character-class and common-word histograms are compared with its language's reference by Jensen-Shannon
distance. The first detects symbol noise and excessive capitalization. The second detects keyword lists and menus,
which lack the stop words found in prose. Evaluating documents against the references requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderstow.functions.columns import evaluate_once, array_literal, regexp_fullmatch
from orderstow.llm import text_statistics as statistics
from orderstow.llm.documents import pack_passthrough_columns, unpack_passthrough_columns
from orderstow.llm.expressions import bind, string_or_empty, tokenize_words
from orderstow.session import collect_at_most

MAX_LANGUAGES = 10_000

# Split evenly across a document's words. Integer weights make sums independent of aggregation order.
_WEIGHT_PER_DOCUMENT = 10_000_000
_SYMBOLS = r"#*$%&|<>"
_REFERENCE_TYPE = "struct<lang:string,class_shares:array<double>,common_words:array<string>,word_shares:array<double>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``.

    Histograms of short texts are subject to sampling noise, so each distance only applies from a minimum length, and
    its threshold is raised by ``noise / sqrt(length)``.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_chars_to_compare: int = 100
    max_character_distance: float = 0.12
    character_noise: float = 1.6
    min_words_to_compare: int = 30
    max_word_distance: float = 0.2
    word_noise: float = 1.3


@dataclass(frozen=True)
class LanguageReference:
    """Reference histograms for a language. The last entry of ``word_shares`` is the share of all other words.

    The reference with ``lang=None`` is the fallback for languages without their own, and has no common words.
    """

    lang: str | None
    class_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


def fit_references(
    docs: DataFrame,
    n_common_words: int = 16,
    min_documents: int = 10,
    min_bytes: int = 200,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` with at least ``min_documents`` documents of ``min_bytes`` or more.

    All qualifying documents are used and weighted equally regardless of length. Class shares are medians, which makes
    them robust to low-quality documents still in the corpus.
    """
    texts_df = _prepare_texts(docs).filter(F.octet_length("text") >= min_bytes)
    language_stats = _compute_median_class_shares(texts_df, min_documents)
    weights = _compute_common_word_weights(
        texts_df.filter(F.col("lang").isin([row.lang for row in language_stats])),
        n_common_words,
    )
    references = []
    for lang, medians, n_documents in language_stats:
        word_weights = [
            *weights[lang].values(),
            n_documents * _WEIGHT_PER_DOCUMENT - sum(weights[lang].values()),
        ]
        references.append(
            LanguageReference(
                lang,
                _normalize_weights(medians),
                list(weights[lang]),
                _normalize_weights(word_weights),
            )
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return every row with its counts, its two distances and a ``kept`` flag.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words``. ``base_failed`` flags text that is too short or too repetitive. Any other text is kept
    unless ``character_distance`` or ``word_distance`` exceeds its threshold. A distance is null if the text is too
    short for it or has no reference. If ``references`` is omitted, they are fitted on ``docs``.

    Rows are evaluated independently, so null and duplicate ids are preserved. Null or empty text fails, and long text
    is not truncated. Rows with a null or missing ``lang`` are compared with the all-language reference, by characters
    only. Other columns pass through unless a result column has the same name. Empty input produces empty output.
    """
    references = fit_references(docs) if references is None else references
    texts_df = _with_character_summary(_prepare_texts(docs)).withColumn(
        "reference", _lookup_reference(F.col("lang"), references)
    )
    metrics = bind(tokenize_words(F.col("text")), partial(_compute_metrics, rules))
    metrics_df = texts_df.select(
        "text", "others", "summary.n_chars", F.inline(F.array(metrics))
    )
    n_words = F.col("n_words")
    n_chars = F.col("n_chars")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_char_outlier = _exceeds_limit(
        "character_distance",
        rules.max_character_distance,
        rules.character_noise,
        n_chars,
    )
    is_word_outlier = _exceeds_limit(
        "word_distance", rules.max_word_distance, rules.word_noise, n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
    }
    return unpack_passthrough_columns(metrics_df.withColumns(flags).drop("n_chars"))


def _prepare_texts(docs: DataFrame) -> DataFrame:
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.select(
        lang.cast("string").alias("lang"),
        string_or_empty("text").alias("text"),
        pack_passthrough_columns(docs),
    )


def _with_character_summary(texts_df: DataFrame) -> DataFrame:
    return texts_df.withColumn(
        "summary", evaluate_once(statistics.character_summary(F.col("text")))
    )


def _normalize_weights(weights: Sequence[float]) -> list[float]:
    return [weight / sum(weights) for weight in weights]


def _compute_median_class_shares(texts_df: DataFrame, min_documents: int) -> list[Row]:
    """Compute median shares per language and overall (under None). Rounding keeps the exact median's state small."""
    histogram = evaluate_once(statistics.character_histogram(F.col("summary")))
    counts_df = _with_character_summary(texts_df).select(
        "lang", "summary.n_chars", histogram.alias("counts")
    )
    shares = (
        F.round(F.col("counts")[i] / F.col("n_chars"), 3)
        for i in range(len(statistics.CHARACTER_CLASSES))
    )
    medians_df = (
        counts_df.withColumn(
            "lang", F.explode(F.array_distinct(F.array("lang", F.lit(None))))
        )
        .groupBy("lang")
        .agg(
            F.array(*map(F.median, shares)).alias("shares"),
            F.count("*").alias("n_documents"),
        )
        .filter((F.col("n_documents") >= min_documents) & (F.array_max("shares") > 0))
    )
    return collect_at_most(medians_df, MAX_LANGUAGES, "languages")


def _compute_common_word_weights(
    texts_df: DataFrame, n_common_words: int
) -> dict[str | None, dict[str, int]]:
    """Return each language's most frequent alphabetic words with their weights."""
    words_df = texts_df.select(
        "lang", evaluate_once(tokenize_words(F.col("text"))).alias("words")
    )
    words_df = words_df.withColumn(
        "votes", F.floor(_WEIGHT_PER_DOCUMENT / F.greatest(F.size("words"), F.lit(1)))
    )
    word_weights = words_df.select(
        "lang", "votes", F.explode("words").alias("word")
    ).groupBy("lang", "word")
    # Apply the regex inside the aggregation so it runs once per distinct word rather than once per occurrence.
    word_weights = word_weights.agg(
        F.when(regexp_fullmatch("word", r"[\p{L}\p{M}]+"), F.sum("votes")).alias(
            "votes"
        )
    ).dropna()
    # Spark applies the top-k limit within each task before this window's shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("votes"), "word")
    )
    top_words_df = word_weights.withColumn("place", row_number).filter(
        F.col("place") <= n_common_words
    )
    weights = defaultdict(dict)
    for row in sorted(
        collect_at_most(top_words_df, MAX_LANGUAGES * n_common_words, "words"),
        key=lambda row: row.place,
    ):
        weights[row.lang][row.word] = row.votes
    return weights


def _lookup_reference(lang: Column, references: Sequence[LanguageReference]) -> Column:
    sorted_references = array_literal(
        map(asdict, sorted(references, key=lambda ref: ref.lang is None)),
        _REFERENCE_TYPE,
    )
    return F.get(
        F.filter(
            sorted_references, lambda ref: (ref["lang"] == lang) | ref["lang"].isNull()
        ),
        0,
    )


def _compute_metrics(rules: QualityRules, words: Column) -> Column:
    summary = F.col("summary")
    reference = F.col("reference")

    def compute_distance(histogram: Column, shares_field: str) -> Column:
        return bind(
            histogram,
            lambda counts: statistics.jensen_shannon_distance(
                counts, reference[shares_field]
            ),
        )

    character_distance = compute_distance(
        statistics.character_histogram(summary), "class_shares"
    )
    word_distance = bind(
        reference["common_words"],
        lambda common_words: compute_distance(
            statistics.word_histogram(words, common_words), "word_shares"
        ),
    )
    can_compare_words = (F.size(words) >= rules.min_words_to_compare) & (
        F.size(reference["common_words"]) > 0
    )
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        (summary["n_chars"] - summary["n_white"]).alias("word_chars"),
        statistics.count_chars(summary["rare"], _SYMBOLS).alias("n_symbols"),
        statistics.count_duplicate_lines(F.col("text")).alias("n_dup_lines"),
        statistics.count_repeated_words(words, rules.repeat_window).alias(
            "n_repeat_words"
        ),
        F.when(
            summary["n_chars"] >= rules.min_chars_to_compare, character_distance
        ).alias("character_distance"),
        F.when(can_compare_words, word_distance).alias("word_distance"),
    )


def _exceeds_limit(
    distance_col: str, limit: float, noise: float, length: Column
) -> Column:
    return F.coalesce(
        F.col(distance_col) > limit + F.try_divide(F.lit(noise), F.sqrt(length)),
        F.lit(False),
    )
