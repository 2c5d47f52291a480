"""Spark column expressions for per-text counts and histograms."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstow.llm.expressions import WHITESPACE_CLASS, array_sum, bind, index_range

# The remaining classes are lowercase or caseless letters, whitespace, and other symbols. Digits count as letters:
# some numbers are normal in prose, and purely numeric text is detected by its word statistics.
_RARE_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "punctuation": r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，",
    "exclamations": "!?¡¿！？",
}
_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}\p{N}"

CHARACTER_CLASSES = ("letters", "white space", *_RARE_CLASSES, "symbols")

# Break-even point: a linear search of this many hashes costs as much per n-gram as sorting by the n-gram's words.
_LINEAR_LOOKUP_LIMIT = 200


def count_chars(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", "")).cast("bigint")


def character_summary(text: Column) -> Column:
    """Compute all values that need a full scan of the text, as a struct of ``n_chars``, ``n_white`` and ``rare``.

    ``rare`` is the text with a-z and spaces removed. It is usually short, so further regexes on it are cheap.
    """

    def build_summary(rare: Column) -> Column:
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        n_whitespace = n_spaces + count_chars(rare, WHITESPACE_CLASS)
        return F.struct(
            F.length(text).alias("n_chars"),
            n_whitespace.alias("n_white"),
            rare.alias("rare"),
        )

    return bind(
        F.regexp_replace(text, f"[{string.ascii_lowercase} ]+", ""), build_summary
    )


def character_histogram(summary: Column) -> Column:
    """Count the code points in each of the ``CHARACTER_CLASSES``, given a ``character_summary``."""

    def count_by_class(remaining: Column) -> Column:
        symbols = F.regexp_replace(
            remaining, f"[{''.join(_RARE_CLASSES.values())}]+", ""
        )
        return F.array(
            summary["n_chars"] - summary["n_white"] - F.length(remaining),
            summary["n_white"],
            *(
                count_chars(remaining, characters)
                for characters in _RARE_CLASSES.values()
            ),
            F.length(symbols),
        )

    return bind(
        F.regexp_replace(summary["rare"], f"[{_LETTERS}{WHITESPACE_CLASS}]+", ""),
        count_by_class,
    )


def word_histogram(words: Column, vocabulary: Column) -> Column:
    """Return the count of each word in a small vocabulary, followed by the out-of-vocabulary count."""

    def count_by_word(known_ids: Column) -> Column:
        counts = F.transform(
            vocabulary,
            lambda _, i: F.size(known_ids) - F.size(F.array_remove(known_ids, i + 1)),
        )
        return F.array_append(counts, F.size(words) - F.size(known_ids))

    max_word_bytes = F.array_max(
        F.transform(vocabulary, lambda word: F.octet_length(word))
    )
    short_words = bind(
        max_word_bytes,
        lambda limit: F.filter(words, lambda word: F.octet_length(word) <= limit),
    )
    word_ids = F.transform(short_words, lambda word: F.array_position(vocabulary, word))
    return bind(F.array_remove(word_ids, 0), count_by_word)


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between a histogram and a reference distribution.

    ``reference`` must sum to 1. The result is null for an empty histogram.
    """

    def entropy(probability: Column) -> Column:
        return F.when(probability == 0, 0.0).otherwise(-probability * F.ln(probability))

    def divergence(total: Column) -> Column:
        observed = F.transform(counts, lambda count: F.try_divide(count, total))
        terms = F.zip_with(
            observed,
            reference,
            lambda p, q: entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2,
        )
        return array_sum(terms, "double") / math.log(2)

    # Rounding can leave the divergence of equal histograms just below zero.
    return F.sqrt(F.abs(bind(array_sum(counts), divergence)))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CLASS}]")
    )
    return bind(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("bigint")


def count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams of ``window`` words, including their first occurrences."""

    def count_repeated(tokens: Column) -> Column:
        def build_ngram(start: Column) -> Column:
            return F.struct(
                F.concat_ws(" ", F.slice(tokens, start + 1, window)).alias("run"),
                start.alias("start"),
            )

        candidates = bind(_hash_ngrams(tokens, window), _find_candidate_starts)
        return bind(
            bind(
                F.sort_array(F.transform(candidates, build_ngram)),
                _find_repeated_starts,
            ),
            count_covered,
        )

    def count_covered(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(window)),
            )
        )

    return bind(words, count_repeated)


def _hash_ngrams(words: Column, window: int) -> Column:
    n_ngrams = F.greatest(F.size(words) - window + 1, F.lit(0))
    ngrams = F.arrays_zip(*(F.slice(words, i + 1, n_ngrams) for i in range(window)))
    return F.transform(ngrams, lambda ngram: F.xxhash64(ngram))


def _find_candidate_starts(hashes: Column) -> Column:
    """Return the start positions of n-grams with a duplicate hash, or of all n-grams if filtering would cost more."""

    def find_duplicates(ordered: Column) -> Column:
        return F.array_distinct(
            F.filter(ordered, lambda value, i: value == F.get(ordered, i + 1))
        )

    def select_starts(duplicates: Column) -> Column:
        starts = index_range(F.size(hashes))
        return F.filter(
            starts,
            lambda start: (F.size(duplicates) > _LINEAR_LOOKUP_LIMIT)
            | F.array_contains(duplicates, hashes[start]),
        )

    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, F.array()).otherwise(
        bind(bind(F.sort_array(hashes), find_duplicates), select_starts)
    )


def _find_repeated_starts(ordered: Column) -> Column:
    def has_duplicate(ngram: Column, i: Column) -> Column:
        return (ngram["run"] == F.get(ordered, i - 1)["run"]) | (
            ngram["run"] == F.get(ordered, i + 1)["run"]
        )

    return F.sort_array(F.filter(ordered, has_duplicate)["start"])
