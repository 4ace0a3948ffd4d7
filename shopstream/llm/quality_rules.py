"""Quality rules whose cutoffs adapt to each language and source.

Fixed cutoffs misjudge sources that are merely different: a forum has shorter words than
a law journal. Each measure of a document is therefore held against the distribution
of that measure among the documents of its own language and source, summarised by mergeable
KLL quantile sketches. Only SQL functions are used, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import settle

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Measures held against adaptive cutoffs, and how far above the usual range of their group each may lie.
ALLOWANCES = {"symbols_per_word": 0.2, "dup_line_share": 0.5, "word_length": 10.0}
#: A cutoff is upper quartile + REACH * (upper quartile - median) + allowance.
REACH = 6
#: The rest of the corpus counts in each group's distribution like so many of its documents.
PRIOR = 10
#: Distributions are mixed as so many values each.
GRID = 64

_BLANK = "[ \\t-\\r]+"
_NOT_BLANK = "[^ \\t-\\r]"


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the word measures of each whole text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    frame = documents.select(
        "doc_id",
        "lang",
        "source",
        F.array_remove(F.split(text, _BLANK), "").alias("words"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_BLANK)).alias("lines"),
    )
    frame = frame.select(
        "doc_id",
        "lang",
        "source",
        "words",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    frame = frame.withColumn(
        "windows",
        F.when(
            F.col("n_words") >= WINDOW,
            F.transform(
                F.slice("words", F.lit(1), F.col("n_words").cast("int") - (WINDOW - 1)),
                lambda word, at: F.xxhash64(word, *[F.get("words", at + k) for k in range(1, WINDOW)]),
            ),
        ),
    ).drop("words")
    # Sorted by hash, equal windows are neighbours; most texts hold none and skip the sort.
    frame = frame.withColumn(
        "keyed",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda key, at: F.struct(key.alias("key"), at.alias("at")))),
        ),
    ).drop("windows")
    repeated = F.filter(
        "keyed",
        lambda item, at: F.coalesce(item["key"] == F.get("keyed", at - 1)["key"], F.lit(False))
        | F.coalesce(item["key"] == F.get("keyed", at + 1)["key"], F.lit(False)),
    )
    places = F.sort_array(F.transform(repeated, lambda item: item["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("until")),
        lambda seen, at: F.struct(
            (seen["words"] + at + WINDOW - F.greatest(at, seen["until"])).alias("words"), (at + WINDOW).alias("until")
        ),
        lambda seen: seen["words"],
    )
    return frame.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("keyed")


def _rates() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
        (F.col("word_chars") / words).alias("word_length"),
    ]


def _points(sketch: Column, weight: Column) -> Column:
    """A distribution as GRID values that share its weight."""
    ranks = F.array(*[F.lit((k + 0.5) / GRID) for k in range(GRID)])
    values = F.kll_sketch_get_quantile_double(sketch, ranks)
    return F.transform(values, lambda value: F.struct(value.alias("value"), (weight / GRID).alias("weight")))


def _cutoff(points: Column, total: Column, allowance: float) -> Column:
    def quantile(rank: float) -> Column:
        return F.aggregate(
            points,
            F.struct(F.lit(0.0).alias("below"), F.lit(0.0).alias("value")),
            lambda seen, point: F.struct(
                (seen["below"] + point["weight"]).alias("below"),
                F.when(seen["below"] < rank * total, point["value"]).otherwise(seen["value"]).alias("value"),
            ),
            lambda seen: seen["value"],
        )

    return quantile(0.75) + REACH * (quantile(0.75) - quantile(0.5)) + allowance


def cutoffs(measured: DataFrame) -> DataFrame:
    """One row per language and source with the cutoff of each measure.

    To the documents of each group, its language adds the weight of PRIOR documents, and to those of the language the
    corpus does. So a few documents are held against the rest, and the more a group has, the more it sets its own range.
    """
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n_docs"), *[F.kll_sketch_agg_double(name).alias(name) for name in ALLOWANCES]
    )
    merged = [F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in ALLOWANCES]
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("n_docs").alias("n_lang"), *merged)
    corpus = groups.agg(*[F.kll_merge_agg_double(name).alias(f"corpus_{name}") for name in ALLOWANCES])
    of_language = PRIOR * F.col("n_lang") / (F.col("n_lang") + PRIOR)
    frame = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(corpus))
    points = [
        F.sort_array(
            F.concat(
                _points(F.col(name), F.col("n_docs")),
                _points(F.col(f"lang_{name}"), of_language),
                _points(F.col(f"corpus_{name}"), PRIOR - of_language),
            )
        ).alias(name)
        for name in ALLOWANCES
    ]
    return frame.select("lang", "source", (F.col("n_docs") + PRIOR).alias("total"), *points).select(
        "lang",
        "source",
        *[_cutoff(F.col(name), F.col("total"), step).alias(f"max_{name}") for name, step in ALLOWANCES.items()],
    )


def judge(documents: DataFrame) -> DataFrame:
    """One row per document: its measures, its group's cutoffs, `base_failed` and `kept`.

    Base rules drop texts of under MIN_WORDS words (a null or empty text has none) and texts
    with more than MAX_REPEAT_PERCENT of their words in repeated windows. Null languages and sources
    form groups of their own. Other columns of `documents` are ignored; repeated rows stay.
    """
    measured = settle(measure(documents).select("*", *_rates()))
    limits = cutoffs(measured).withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    usual = F.lit(True)
    for name in ALLOWANCES:
        usual &= F.col(name) <= F.col(f"max_{name}")
    return (
        measured.join(
            limits,
            F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")),
            "left",
        )
        .drop("group_lang", "group_source")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns. Null and empty texts go; repeated rows share their fate."""
    good = judge(documents).where("kept").select("doc_id")
    return documents.join(good, "doc_id", "left_semi").select(documents.columns)
