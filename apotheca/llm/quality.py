"""Quality rules whose limits adapt to each language and source.

Each text is measured (symbols, repeated lines, repeated word runs, capitals, word
length). KLL quantile sketches of every measure are built per language and source. They
merge, so groups with few documents borrow the sketch of their language, and that of the
whole corpus. A document is rejected when a measure lies far above what its own group
shows as normal, or when it breaks one of two fixed rules.

Null text counts as empty and is rejected; null language or source is a group of its own.
Repeated rows are judged each on its own. All columns of the input are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apotheca.llm import textscan
from apotheca.llm.frames import column, free_name, longs, stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
SYMBOLS = textscan.byte_class(b"#*$%&|<>")
CAPITALS = textscan.byte_class(bytes(range(65, 91)))
MARKS = textscan.byte_class(b"!?;:=~^_@\\/{}[]()\"'`+")

#: Measure: (how it is computed from the counts, least distance above the median that matters).
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.15),
    "marks_per_word": ("n_marks / n_words", 0.25),
    "capitals_share": ("n_capitals / word_chars", 0.25),
    "repeated_lines_share": ("n_dup_lines / n_lines", 0.4),
    "repeated_words_share": ("n_repeat_words / n_words", 0.2),
    "word_length": ("word_chars / n_words", 4.0),
}


def _measure_block(block: textscan.Block) -> list[np.ndarray]:
    n = len(block)
    found = textscan.words(block)
    in_word = textscan.NON_SPACE[block.data]
    whole_chars = (block.data & 0xC0) != 0x80

    rows = textscan.lines(block)
    word_bytes = np.concatenate(([0], np.cumsum(in_word, dtype=np.int64)))
    filled = word_bytes[rows.end] > word_bytes[rows.start]
    text, keys = rows.text[filled], rows.hash[filled]
    order = np.lexsort((keys, text))
    again = np.zeros(len(order), bool)
    again[1:] = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])

    first, runs = textscan.windows(found, 8)
    twice = first[textscan.repeated(textscan.mix(runs + found.text[first].astype(np.uint64)))]
    edges = np.zeros(len(found.text) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + 8, -1)
    covered = np.cumsum(edges[:-1]) > 0

    return [
        found.counts(n),
        block.per_text(in_word & whole_chars),
        block.per_text(SYMBOLS[block.data]),
        np.bincount(text[order][again], minlength=n),
        np.bincount(found.text[covered], minlength=n),
        np.bincount(text, minlength=n),
        block.per_text(CAPITALS[block.data]),
        block.per_text(MARKS[block.data]),
    ]


@F.arrow_udf(longs(*COUNTS))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of one text: its words, the code points in them, symbols and repetition."""
    parts = [_measure_block(b) for b in textscan.blocks(texts)]
    columns = [np.concatenate(c) if parts else np.zeros(0, np.int64) for c in (zip(*parts) if parts else [()] * len(COUNTS))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def breaks_fixed_rules(counts: Column) -> Column:
    """Under 20 words, or over 30 percent of the words in runs of eight that repeat."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def _measures(counts: Column) -> dict[str, Column]:
    found = {}
    for name, (formula, _) in MEASURES.items():
        over, under = formula.split(" / ")
        found[name] = F.coalesce(F.try_divide(counts[over].cast("double"), counts[under].cast("double")), F.lit(0.0))
    return found


def adaptive_limits(counted: DataFrame, spread: float, least_rows: int) -> DataFrame:
    """Upper limit of every measure for each (lang, source), from merged quantile sketches.

    ``counted`` has lang, source and counts. The limit is the median plus ``spread`` times
    the distance to the lower quartile, or plus the measure's least distance if that is more.
    Junk lies above the median, so a source with much of it doesn't widen its own limits.
    """
    sketches = stored(
        counted.groupBy("lang", "source").agg(
            F.count("*").alias("rows"),
            *[F.kll_sketch_agg_double(m).alias(name) for name, m in _measures(F.col("counts")).items()],
        ),
        "quality-sketches",
    )
    merged = lambda suffix: [F.kll_merge_agg_double(m).alias(m + suffix) for m in MEASURES]
    by_lang = sketches.groupBy("lang").agg(F.sum("rows").alias("lang_rows"), *merged("_lang"))
    overall = sketches.agg(*merged("_all"))
    own = sketches.join(by_lang.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).crossJoin(overall)

    def limit(measure: str) -> Column:
        sketch = (
            F.when(F.col("rows") >= least_rows, F.col(measure))
            .when(F.col("lang_rows") >= least_rows, F.col(f"{measure}_lang"))
            .otherwise(F.col(f"{measure}_all"))
        )
        middle = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
        lower = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25))
        return middle + F.greatest(spread * (middle - lower), F.lit(MEASURES[measure][1]))

    return own.select("lang", "source", F.struct(*[limit(m).alias(m) for m in MEASURES]).alias("limits"))


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    spread: float = 6.0,
    least_rows: int = 200,
    into: str = "quality",
) -> DataFrame:
    """Add a struct column ``into`` with the counts, ``base_failed`` and ``kept``.

    The texts are read twice, once for the sketches and once for the verdicts, and never
    shuffled. The table of limits has a row per language and source.
    """
    counted = docs.select(column(docs, lang).alias("lang"), column(docs, source).alias("source"), text_counts(column(docs, text)).alias("counts"))
    limits = stored(adaptive_limits(counted, spread, least_rows), "quality-limits")

    counts, of_lang, of_source, limit = (free_name(docs, n) for n in ("_counts", "_of_lang", "_of_source", "_limits"))
    limits = limits.select(F.col("lang").alias(of_lang), F.col("source").alias(of_source), F.col("limits").alias(limit))
    judged = docs.withColumn(counts, text_counts(column(docs, text))).join(
        limits, column(docs, lang).eqNullSafe(F.col(of_lang)) & column(docs, source).eqNullSafe(F.col(of_source)), "left"
    )
    failed = breaks_fixed_rules(F.col(counts))
    usual = F.lit(True)
    for name, measure in _measures(F.col(counts)).items():
        usual &= measure <= F.col(limit)[name]
    verdict = F.struct(
        *[F.col(counts)[c].alias(c) for c in COUNTS], failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(True))).alias("kept")
    )
    return judged.select(*[column(docs, c) for c in docs.columns if c.lower() != into.lower()], verdict.alias(into))


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass :func:`judge_quality`, with their columns as they were."""
    verdict = free_name(docs, "_quality")
    judged = judge_quality(docs, into=verdict, **options)
    return judged.where(F.col(verdict)["kept"]).select(*[column(judged, c) for c in docs.columns])
