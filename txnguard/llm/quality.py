"""Quality rules with thresholds that adapt to each language and source.

Fixed rules catch texts that are too short or repeat themselves. Rates of symbols and of
punctuation are held against quantile sketches of the text's own language and source; where
a source has few texts, the merged sketch of its language or of everything stands in.
Everything is built-in functions: no shuffle for the measures, one row per group for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest texts of a group whose own quantiles are used.
LEAST_TEXTS = 200
#: A rate's limit: its median plus SPREAD times the distance of its lower quartile from it, but at least the floor.
#: The upper half has no say, as junk would raise the limit once it makes up a quarter of a group.
SPREAD = 20
#: Counted characters and the floor of their limit for each word.
RATES = {"n_symbols": 0.1, "n_marks": 0.3}
#: Characters that any text may have beyond its limits, so that short texts are not judged by a few.
SLACK = 5

SPACE = r"[ \\t-\\r]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_marks", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of ``text``: counts (long) named in MEASURES, replacing columns of these names.

    Words are runs of characters other than space and U+0009 to U+000D. ``n_repeat_words`` counts
    words in 5-word windows that occur twice or more in the text, the first occurrence included.
    A null text measures as empty.
    """
    out = docs.drop(*MEASURES).withColumn("_text", F.coalesce("text", F.lit("")))
    out = out.withColumn("_words", F.expr(f"filter(split(_text, '{SPACE}'), w -> w <> '')"))
    window = ", ".join(f"_words[i + {k}]" for k in range(5))
    out = out.withColumn("_windows", F.expr(f"IF(size(_words) < 6, array(), transform(sequence(0, size(_words) - 5), i -> xxhash64({window})))"))
    out = out.withColumn(
        "_sorted",
        F.expr(
            "IF(size(array_distinct(_windows)) = size(_windows), NULL,"
            " sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i))))"
        ),
    )
    twice = "coalesce(get(_sorted, k - 1).h = s.h, false) OR coalesce(get(_sorted, k + 1).h = s.h, false)"
    out = out.withColumn("_repeats", F.expr(f"sort_array(transform(filter(_sorted, (s, k) -> {twice}), s -> s.i))"))
    covered = "aggregate(transform(_repeats, (p, k) -> least(5, coalesce(get(_repeats, k + 1) - p, 5))), 0, (a, x) -> a + x)"
    lines = r"filter(split(_text, '\n'), l -> l rlike '[^ \\t-\\r]')"
    measures = {
        "n_words": "size(_words)",
        "word_chars": "length(array_join(_words, ''))",
        "n_symbols": "regexp_count(_text, '[#*$%&|<>]')",
        "n_marks": r"regexp_count(_text, '\\p{Punct}')",
        "n_repeat_words": f"coalesce({covered}, 0)",
    }
    out = out.withColumn("_lines", F.expr(lines)).withColumns({k: F.expr(v).cast("long") for k, v in measures.items()})
    out = out.withColumn("n_dup_lines", F.expr("size(_lines) - size(array_distinct(_lines))").cast("long"))
    return out.drop("_text", "_words", "_windows", "_sorted", "_repeats", "_lines")


def thresholds(measured: DataFrame) -> DataFrame:
    """Limits for each lang and source: columns max_n_symbols and max_n_marks, a rate for each word."""
    words = measured.where("n_words > 0")
    rates = {k: F.kll_sketch_agg_double(F.col(k) / F.col("n_words")).alias(k) for k in RATES}
    groups = words.groupBy("lang", "source").agg(F.count("*").alias("texts"), *rates.values())
    merged = [F.sum("texts").alias("texts"), *(F.kll_merge_agg_double(k).alias(k) for k in RATES)]
    wider = groups.groupBy("lang").agg(*merged)
    everything = groups.agg(*merged)

    def limits(table: DataFrame, name: str) -> DataFrame:
        out = {}
        for k, floor in RATES.items():
            q = F.kll_sketch_get_quantile_double(k, F.array(F.lit(0.25), F.lit(0.5)))
            out[f"{name}_{k}"] = F.greatest(q[1] + SPREAD * (q[1] - q[0]), F.lit(floor))
        keys = [c for c in ("lang", "source") if c in table.columns]
        return table.select(*keys, F.col("texts").alias(f"{name}_texts"), *(v.alias(k) for k, v in out.items()))

    own, wide, all_ = limits(groups, "own"), limits(wider, "wide").withColumnRenamed("lang", "lang_"), limits(everything, "all")
    joined = own.join(wide, F.col("lang").eqNullSafe(F.col("lang_")), "left").join(F.broadcast(all_))  # one row
    choose = lambda k: (
        F.when(F.col("own_texts") >= LEAST_TEXTS, F.col(f"own_{k}"))
        .when(F.col("wide_texts") >= LEAST_TEXTS, F.col(f"wide_{k}"))
        .otherwise(F.col(f"all_{k}"))
    )
    return joined.select("lang", "source", *(choose(k).alias(f"max_{k}") for k in RATES))


def judge_quality(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents, which also need ``lang`` and ``source``.

    ``base_failed``: under 10 words, or over 20 in 100 words in repeated windows. Other texts are
    kept unless a rate is over the limit of their language and source. Nulls in lang or source form
    groups of their own. ``measured`` is read twice, so pass a stored table.
    """
    limits = thresholds(measured).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(f"max_{k}" for k in RATES))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.lit(True)
    for k in RATES:
        within &= F.col(k) <= F.col(f"max_{k}") * F.col("n_words") + SLACK
    judged = measured.drop("base_failed", "kept", *(f"max_{k}" for k in RATES)).join(limits, same, "left")
    return judged.withColumns({"base_failed": failed, "kept": ~failed & F.coalesce(within, F.lit(True))}).drop("_lang", "_source")
