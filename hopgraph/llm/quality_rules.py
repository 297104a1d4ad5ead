"""Rule-based quality filtering: a table of thresholds, compiled into built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    flatten,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    zip_with,
)

from hopgraph.llm.documents import temp_column_name, clean_utf8
from hopgraph.llm.lexicon import STOP_WORDS

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A bounds check on `count`, or on the ratio `count` / `per`. A ratio with a zero denominator is treated as 0."""

    name: str
    count: str
    per: str | None = None
    at_least: float = -inf
    at_most: float = inf

    def value(self) -> Column:
        return coalesce(try_divide(self.count, self.per or lit(1)), lit(0.0))

    def fails(self) -> Column:
        return ~self.value().between(self.at_least, self.at_most)


BASE_RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
# Based on Rae et al., "Scaling language models: methods, analysis and insights from training Gopher", 2021, appendix A.
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `with_text_counts` columns, each rule's value in `measures`, the names of `failed_rules`, and `kept`.

    All rules compile to a single projection, with no shuffle or UDF. Bounds are inclusive. All counts are 0 for
    empty text.

    The default `stop_words` cover German, English, Spanish and French, so good text in any other language fails the
    "stop_words" rule. For such a corpus, pass a custom list or omit that rule.
    """
    failed_rules = array_compact(
        array(*(when(rule.fails(), rule.name) for rule in rules))
    ).cast("array<string>")
    measures = struct(*(rule.value().alias(rule.name) for rule in rules))
    result_columns = {
        "measures": measures,
        "failed_rules": failed_rules,
        "kept": size(failed_rules) == 0,
    }
    return with_text_counts(docs, stop_words).withColumns(result_columns)


def with_text_counts(
    docs: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add the count columns that rules can reference. Words are split on ASCII whitespace; blank lines are ignored.

    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that
    occurs more than once in the text, including its first occurrence.
    """
    text = clean_utf8()
    words_col = temp_column_name()
    lines_col = temp_column_name()
    windows_col = temp_column_name()

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines_col, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return right(btrim(line, lit(" \t\r")), lit(3)).rlike(r"\.\.\.|…$")

    def is_stop_word(word: Column) -> Column:
        return lower(btrim(word, lit(".,;:!?\"'()"))).isin(sorted(stop_words))

    counts = {
        "n_words": size(words_col),
        "word_chars": length(array_join(words_col, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words_col, is_stop_word)),
        "n_repeat_words": _count_repeated_words(col(windows_col)),
        "n_lines": size(lines_col),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": size(F.filter(lines_col, ends_with_ellipsis)),
    }
    split_columns = {
        words_col: regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines_col: F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    return (
        docs.withColumns(split_columns)
        .withColumn(windows_col, _sorted_windows(col(words_col)))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop(words_col, lines_col, windows_col)
    )


def _sorted_windows(words: Column) -> Column:
    """Return `(words, start)` for every sliding window, sorted so that equal windows are adjacent."""
    n_windows = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    windows = arrays_zip(
        *(F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WINDOW))
    )
    starts = F.slice(sequence(lit(0), n_windows), 1, n_windows)
    return sort_array(arrays_zip(windows.alias("words"), starts.alias("start")))


def _count_repeated_words(windows: Column) -> Column:
    def get_repeated_positions(current_window: Column, next_window: Column) -> Column:
        positions = (
            window["start"] + offset
            for window in (current_window, next_window)
            for offset in range(REPEAT_WINDOW)
        )
        return when(current_window["words"] == next_window["words"], array(*positions))

    positions = zip_with(
        windows, F.slice(windows, 2, size(windows)), get_repeated_positions
    )
    return size(array_distinct(flatten(array_compact(positions))))
