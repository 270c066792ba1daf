"""Quality rules whose cutoffs follow the data instead of being fixed.

Every document is measured by counting (words, symbols, repeated lines,
repeated passages).  For each language and source a mergeable quantile sketch
describes how its documents are distributed, and a document is rejected when
one of its measures lies far outside the bulk of its own group.  A source that
writes many tables therefore tolerates more symbols than a source of prose.

All work is done by built-in column functions.  Only the sketches, one row for
each language and source, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.common import read_documents, stage_rows

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

# Bits that hold a word's position; a string can't have more words.
POSITION_BITS = 30
POSITION = (1 << POSITION_BITS) - 1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Quantiles that describe the bulk of a group, and how many times their
# distance a document may lie above the upper one.  Neither lies above the
# median, so junk can't raise the cutoff until it is half of a group.
BULK = (0.25, 0.5)
REACH = 4.0

# The shares that are compared, what each one counts, and how many of those a
# single event adds: a run of three words that occurs twice repeats six.
SHARES = {
    "symbol_share": ("n_symbols", 1),
    "dup_line_share": ("n_dup_lines", 1),
    "repeat_share": ("n_repeat_words", 6),
}

# A share may exceed its cutoff by so many standard errors, since one repeated
# line in a text of three says little.  Long texts get as much room as one of
# ``TYPICAL`` words or lines, because chance repetitions grow with the length.
ERRORS = 2.5
TYPICAL = 300

# Groups with fewer documents than this use the merged sketch of their
# language, and languages with fewer use the sketch of the whole table.
MIN_GROUP = 100

# Cutoff tables of at most this many rows are broadcast; larger ones are joined
# by a shuffle.
BROADCAST_ROWS = 100_000


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and shares that the rules look at.

    A null text counts as empty.  Added columns: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and the shares named in
    ``SHARES`` (zero for a text without words).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("_words", F.array_remove(F.split(body, f"[{SPACE}]+"), ""))
    hashed = split.withColumn(
        "_hashes",
        F.when(F.size("_words") >= 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), _hash_run)),
    )
    # Positions whose run seems to occur again: part of the hash and the
    # position share one number, so that sorting is cheap and equal runs are
    # neighbours.  Most texts have none and skip this.
    likely = hashed.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
            F.sort_array(F.transform("_hashes", _hash_and_position)),
        ),
    ).withColumn("_likely", F.filter("_sorted", _beside_equal_hash))
    # The whole hash decides.
    runs = likely.withColumn(
        "_runs", F.sort_array(F.transform("_likely", lambda x: _run_at(x.bitwiseAND(F.lit(POSITION)))))
    )
    repeated = runs.withColumn(
        "_starts", F.sort_array(F.transform(F.filter("_runs", _beside_equal_run), lambda r: r["at"]))
    )
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counted = repeated.withColumn("_lines", lines).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(
            F.aggregate(
                F.transform("_starts", _new_words), F.lit(0), lambda total, n: total + n
            ),
            F.lit(0),
        ).cast("long"),
        "_n_lines": F.size("_lines"),
    })
    return counted.withColumns({
        "symbol_share": _share("n_symbols", "n_words"),
        "dup_line_share": _share("n_dup_lines", "_n_lines"),
        "repeat_share": _share("n_repeat_words", "n_words"),
    }).drop(
        "_words", "_hashes", "_sorted", "_likely", "_runs", "_starts", "_lines", "_n_lines"
    )


def _hash_run(i: Column) -> Column:
    word = F.col("_words")
    return F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2))


def _hash_and_position(run: Column, i: Column) -> Column:
    return run.bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long"))


def _beside_equal_hash(x: Column, i: Column) -> Column:
    def part(value: Column) -> Column:
        return F.shiftright(value, POSITION_BITS)

    return (part(x) == part(F.get("_sorted", i - 1))) | (part(x) == part(F.get("_sorted", i + 1)))


def _run_at(position: Column) -> Column:
    at = position.cast("int")
    return F.struct(F.get("_hashes", at).alias("run"), at.alias("at"))


def _beside_equal_run(run: Column, i: Column) -> Column:
    return (run["run"] == F.get("_runs", i - 1)["run"]) | (run["run"] == F.get("_runs", i + 1)["run"])


def _new_words(start: Column, i: Column) -> Column:
    """Words of this run that the next repeated run doesn't cover as well."""
    following = F.get(F.col("_starts"), i + 1)
    return F.least(F.lit(3), F.coalesce(following - start, F.lit(3)))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


def fit_cutoffs(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row of cutoffs for each language and source, from quantile sketches.

    Each group is sketched once; the sketches of a language's sources, and then
    those of all languages, are merged for groups too small to judge alone.
    Null languages and sources are groups like any other.
    """
    names = list(SHARES)
    groups = measured.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names]
    )
    groups = stage_rows(groups)
    merge = [F.sum("_n").alias("_n"), *[F.kll_merge_agg_double(m).alias(m) for m in names]]
    langs = _cutoffs(groups.groupBy("_lang").agg(*merge), "_of_lang").withColumnRenamed("_lang", "_l")
    every = _cutoffs(groups.agg(*merge), "_of_all")
    joined = (
        _cutoffs(groups, "_own")
        .join(langs, F.col("_lang").eqNullSafe(F.col("_l")), "left")
        .join(F.broadcast(every), how="left")
    )
    return joined.select(
        "_lang",
        "_source",
        *[
            F.when(F.col("_own_n") >= MIN_GROUP, F.col(f"_own_{m}"))
            .when(F.col("_of_lang_n") >= MIN_GROUP, F.col(f"_of_lang_{m}"))
            .otherwise(F.col(f"_of_all_{m}"))
            .alias(f"_max_{m}")
            for m in names
        ],
    )


def _cutoffs(sketches: DataFrame, prefix: str) -> DataFrame:
    lower, upper = BULK
    at = F.kll_sketch_get_quantile_double
    keys = [c for c in sketches.columns if c in ("_lang", "_source")]
    return sketches.select(
        *keys,
        F.col("_n").alias(f"{prefix}_n"),
        *[
            (at(m, F.lit(upper)) + REACH * (at(m, F.lit(upper)) - at(m, F.lit(lower)))).alias(f"{prefix}_{m}")
            for m in SHARES
        ],
    )


def _beyond_chance(share: str) -> Column:
    """The part of a share that its standard errors don't explain."""
    part, event = SHARES[share]
    of_one = F.greatest(F.try_divide(F.col(share), F.col(part)), F.lit(1 / TYPICAL))
    return F.col(share) - ERRORS * F.sqrt(event * F.col(share) * of_one)


def judge(measured: DataFrame, cutoffs: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` by joining each document's cutoffs."""
    if cutoffs.count() <= BROADCAST_ROWS:
        cutoffs = F.broadcast(cutoffs)
    joined = measured.join(
        cutoffs,
        F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")),
        "left",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    outside = F.lit(False)
    for m in SHARES:
        outside = outside | (_beyond_chance(m) > F.col(f"_max_{m}"))
    return joined.withColumns({
        "base_failed": failed, "kept": ~failed & ~F.coalesce(outside, F.lit(False))
    }).drop("_lang", "_source", *[f"_max_{m}" for m in SHARES])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every stored document; rejected ones are listed too."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", "source")
    measured = stage_rows(measure(docs).drop("text"))
    return judge(measured, fit_cutoffs(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *SHARES,
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    The cutoffs come from a first pass that keeps only counts; the second pass
    measures again, which moves no text between machines.
    """
    slim = measure(docs.select("text", "lang", "source")).drop("text")
    cutoffs = stage_rows(fit_cutoffs(slim))
    # The row number keeps the optimizer from moving the filter below the
    # measures, where it would repeat their work once for each mention.
    numbered = measure(docs).withColumn("_row", F.monotonically_increasing_id())
    return judge(numbered, cutoffs).where("kept AND _row >= 0").select(*docs.columns)
