"""Evaluate text quality against threshold rules, compiled into a single projection of Spark built-in functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starsmelt.llm.documents import expand_struct
from starsmelt.llm.words import WORD_PATTERN, extract_words

REPEAT_NGRAM_SIZE = 5
SYMBOLS = "#*$%&|<>"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"a and are as at be by for from have in is it of on that the this to was with".split(),
    *"auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    *"au dans de du en est et il la le les pas pour que qui un une".split(),
    *"al con del el es las lo los no para por se su una y".split(),
)


class Threshold(NamedTuple):
    """A text fails if the metric is outside the inclusive bounds. Texts under ``from_words`` words are exempt."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


# Minimum requirements for usable text, applied regardless of the other thresholds.
BASE_THRESHOLDS = (
    Threshold("n_words", at_least=10),
    Threshold("repeat_word_ratio", at_most=0.2),
)

THRESHOLDS = (
    Threshold("mean_word_length", at_least=2.5, at_most=12),
    Threshold("symbol_ratio", at_most=0.25),
    Threshold("capital_ratio", at_most=0.4),
    Threshold("digit_ratio", at_most=0.3),
    Threshold("stop_word_ratio", at_least=0.04, from_words=50),
    Threshold("duplicate_line_ratio", at_most=0.3),
    Threshold("bullet_line_ratio", at_most=0.9),
    Threshold("ellipsis_line_ratio", at_most=0.3, from_words=50),
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: func(x))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting the n-grams makes duplicates adjacent."""
    starts = sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda start, i: least(
                start - get(positions, i - 1), lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = array_distinct(transform(starts, lambda i: xxhash64(*get_ngram(i))))
    all_distinct = (size(words) <= REPEAT_NGRAM_SIZE) | (
        size(hashes) == size(words) - REPEAT_NGRAM_SIZE + 1
    )
    return when(all_distinct, 0).otherwise(
        _evaluate_once(
            _evaluate_once(sort_array(ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_characters(char_class: str) -> Column:
        return octet_length(text) - octet_length(
            regexp_replace(text, f"[{char_class}]+", "")
        )

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_characters(SYMBOLS),
        "n_capitals": count_characters("A-Z"),
        "n_digits": count_characters("0-9"),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(
                lines, lambda line: substring(ltrim(line), 1, 1).isin("-", "*", "•")
            )
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: _ends_in_ellipsis(rtrim(line, lit(" \t\r"))))
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_in_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _get_failed_rules(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    """Return the names of out-of-bounds metrics. A missing bound or a zero denominator never causes a failure."""

    def check_rule(rule: Threshold) -> Column:
        operands = RATIOS.get(rule.measure)
        value = (
            try_divide(counts[operands[0]], counts[operands[1]])
            if operands
            else counts[rule.measure]
        )
        out_of_bounds = (value < lit(rule.at_least)) | (value > lit(rule.at_most))
        return when(
            out_of_bounds & (counts["n_words"] >= rule.from_words), rule.measure
        )

    return array_compact(array(*map(check_rule, thresholds)).cast("array<string>"))


def judge_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add word, character and line counts for each text, along with the results of the threshold checks.

    Each threshold refers to a count or one of ``RATIOS``. ``failed_rules`` lists the metrics that are out of bounds,
    ``base_failed`` is true if any of ``BASE_THRESHOLDS`` failed, and ``kept`` is true if no rule failed. Only lines
    containing a word are counted, and only ASCII capitals and digits. Runs in O(n log n) time in the text length.

    A null or empty text has counts of 0 and fails the base thresholds. Rows are evaluated independently, so ids and
    duplicates don't affect the result. Existing columns with the output names are overwritten.
    """
    text_col = coalesce(col(text), lit(""))
    lines = F.filter(split(text_col, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = struct(extract_words(text_col).alias("words"), lines.alias("lines"))

    def add_rule_results(counts: Column) -> Column:
        failed_rules = _get_failed_rules(counts, (*BASE_THRESHOLDS, *thresholds))
        return (
            counts.withField("failed_rules", failed_rules)
            .withField(
                "base_failed", size(_get_failed_rules(counts, BASE_THRESHOLDS)) > 0
            )
            .withField("kept", size(failed_rules) == 0)
        )

    text_counts = _evaluate_once(
        tokenized,
        lambda x: _compute_text_counts(text_col, x["words"], x["lines"], stop_words),
    )
    return expand_struct(documents, _evaluate_once(text_counts, add_rule_results))
