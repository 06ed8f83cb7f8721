"""Per-document text statistics, computed row by row with built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.llm.frames import with_computed_columns

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = (
    "symbols_per_word",
    "repeat_word_share",
    "dup_line_share",
    "mean_word_length",
    "capital_share",
    "digit_share",
    "exclamations_per_word",
    "words_per_line",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` and `RATIOS` columns to a DataFrame prepared by `ColumnIsolator`.

    All values are 0 for a null or empty text. Words are split on ASCII whitespace. A duplicate line
    is a non-blank line equal to an earlier one. A repeat word is part of a trigram that occurs more
    than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    df = with_computed_columns(
        docs,
        words=F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        ),
        lines=F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ),
    )
    df = with_computed_columns(df, windows=_sorted_trigrams(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
        "n_lines": F.size("lines"),
    }
    df = with_computed_columns(
        df, **{name: count.cast("bigint") for name, count in counts.items()}
    )

    def safe_ratio(numerator: Column, denominator: str) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    ratios = {
        "symbols_per_word": safe_ratio(F.col("n_symbols"), "n_words"),
        "repeat_word_share": safe_ratio(F.col("n_repeat_words"), "n_words"),
        "dup_line_share": safe_ratio(F.col("n_dup_lines"), "n_lines"),
        "mean_word_length": safe_ratio(F.col("word_chars"), "n_words"),
        "capital_share": safe_ratio(
            F.regexp_count(text, F.lit(r"\p{Lu}")), "word_chars"
        ),
        "digit_share": safe_ratio(F.regexp_count(text, F.lit("[0-9]")), "word_chars"),
        "exclamations_per_word": safe_ratio(
            F.regexp_count(text, F.lit("!")), "n_words"
        ),
        "words_per_line": safe_ratio(F.col("n_words"), "n_lines"),
    }
    return df.withColumns(ratios).drop("words", "lines", "windows", "n_lines")


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [F.slice(words, start, n_trigrams) for start in (1, 2, 3)]
    return F.sort_array(
        F.arrays_zip(*shifted, F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams))
    )


def _count_words_in_repeats(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        current = trigrams[index]
        following = trigrams[index + 1]
        return (
            (current["2"] == following["2"])
            & (current["1"] == following["1"])
            & (current["0"] == following["0"])
        )

    def get_word_positions(index: Column) -> Column:
        starts = (trigrams[index]["3"], trigrams[index + 1]["3"])
        return F.array(*(start + offset for start in starts for offset in range(3)))

    repeat_indices = F.filter(F.sequence(F.lit(0), F.size(trigrams) - 2), equals_next)
    covered_positions = F.array_distinct(
        F.flatten(F.transform(repeat_indices, get_word_positions))
    )
    return F.when(F.size(trigrams) > 1, F.size(covered_positions)).otherwise(0)
