"""Filtering URLs by host and path rules, and by what their characters look like.

Rules decide the URLs that they fit.  From those, two character models are
learned, one of allowed and one of blocked URLs, which judge the rest.  Each
model predicts a character from up to four before it; the counts of a longer
context are smoothed with the prediction of the next shorter one, so a context
never seen falls back by itself.  A URL's score is the difference of its log
likelihoods by character.  The cutoff is calibrated on URLs that the models
haven't seen: it lies halfway between the typical blocked URL and the score that
almost all allowed ones reach.

Everything is counted and joined by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.common import stage_rows

# What a host, with its subdomains, and the beginning of a path lead to.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

CONTEXT = 4
# Weight of the shorter context's prediction, in characters.
SMOOTHING = 2.0
CHARACTERS = 256

# One labelled URL in so many calibrates and teaches nothing.
CALIBRATION_FOLDS = 5
# The share of allowed URLs that may fall below the cutoff.
LOST_SHARE = 0.01

# Score tables of at most this many rows are broadcast.
BROADCAST_ROWS = 300_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty if there is no ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", ""))
    host = F.regexp_extract(after, r"\A[^/?#]*", 0)
    path = F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # later ones win
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """A row for each character of each URL, with up to CONTEXT before it."""
    at = F.explode(F.sequence(F.lit(1), F.length("url")))
    return urls.where(F.length("url") > 0).withColumn("_at", at).withColumn(
        "gram",
        F.substring(
            F.col("url"), F.greatest(F.col("_at") - CONTEXT, F.lit(1)), F.least(F.col("_at"), F.lit(CONTEXT + 1))
        ),
    )


def _ends(gram: Column) -> Column:
    """The endings of a gram with 1, 2, ... characters."""
    return F.transform(F.sequence(F.lit(1), F.length(gram)), lambda n: F.right(gram, n))


def fit_scores(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """``gram`` and ``score`` for every gram of ``urls``.

    ``labelled`` has ``url`` and ``allowed``.  The score is the log of how much
    likelier the gram's last character is in allowed than in blocked URLs.
    """
    sums = [
        F.sum(F.when(F.col("allowed"), F.col("n"))).alias("good"),
        F.sum(F.when(~F.col("allowed"), F.col("n"))).alias("bad"),
    ]
    whole = _grams(labelled).groupBy("gram", "allowed").agg(F.count(F.lit(1)).alias("n"))
    seen = stage_rows(whole.select("allowed", "n", F.explode(_ends(F.col("gram"))).alias("end")).groupBy("end").agg(*sums))
    before = F.expr("left(end, length(end) - 1)").alias("before")
    contexts = seen.groupBy(before).agg(F.sum("good").alias("good_before"), F.sum("bad").alias("bad_before"))
    wanted = _grams(urls).select("gram").distinct().select("gram", F.explode(_ends(F.col("gram"))).alias("end"))
    counted = (
        wanted.join(seen, "end", "left")
        .withColumn("before", before)
        .join(contexts, "before", "left")
        .na.fill(0, ["good", "bad", "good_before", "bad_before"])
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(F.struct(F.length("end"), "good", "good_before", "bad", "bad_before"))).alias("ends"))
    )

    def likelihood(n: str, total: str) -> Column:
        def longer(shorter: Column, end: Column) -> Column:
            return (end[n] + SMOOTHING * shorter) / (end[total] + SMOOTHING)

        return F.aggregate("ends", F.lit(1.0 / CHARACTERS), longer)

    score = F.log(likelihood("good", "good_before")) - F.log(likelihood("bad", "bad_before"))
    return counted.select("gram", score.alias("score"))


def score_urls(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """``url`` and ``score`` by character, once for each distinct URL that isn't empty."""
    urls = urls.select("url").distinct()
    scores = stage_rows(fit_scores(urls, labelled))
    if scores.count() <= BROADCAST_ROWS:
        scores = F.broadcast(scores)
    return _grams(urls).join(scores, "gram").groupBy("url").agg(F.avg("score").alias("score"))


def _calibrated(scored: DataFrame) -> float | None:
    """The score below which a URL is blocked; null without URLs of both kinds."""
    score = F.col("score")
    allowed, blocked = scored.agg(
        F.percentile_approx(F.when(F.col("allowed"), score), LOST_SHARE, 10_000),
        F.percentile_approx(F.when(~F.col("allowed"), score), 0.5, 10_000),
    ).first()
    return None if allowed is None or blocked is None else min(allowed, (allowed + blocked) / 2)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to ``pages`` (``url``).

    The score is null where a rule decided.  URLs that are null or empty, and
    all URLs while the rules haven't both allowed and blocked some, are allowed.
    """
    host, path = split_url(F.col("url"))
    ruled = pages.withColumns({"host": host, "path": path})
    ruled = ruled.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    ruled = ruled.withColumn("_by_rule", F.element_at(verdicts, F.col("rule")))
    urls = stage_rows(ruled.where("url IS NOT NULL").groupBy("url").agg(F.first("_by_rule").alias("by_rule")))

    fold = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS))
    labelled = urls.where("by_rule IS NOT NULL").select("url", (F.col("by_rule") == "allow").alias("allowed"), fold.alias("fold"))
    held, taught = labelled.where("fold = 0"), labelled.where("fold > 0")
    open_urls = urls.where("by_rule IS NULL")
    scored = stage_rows(score_urls(open_urls.select("url").union(held.select("url")), taught))
    cutoff = _calibrated(scored.join(held, "url"))
    if cutoff is None or taught.where("allowed").isEmpty() or taught.where("NOT allowed").isEmpty():
        cutoff = float("-inf")
    scored = scored.join(open_urls, "url", "left_semi").withColumnRenamed("url", "_url")
    by_model = F.when(F.col("score") < cutoff, "block").otherwise("allow")
    return (
        ruled.join(scored, F.col("url") == F.col("_url"), "left")
        .withColumn("verdict", F.coalesce("_by_rule", by_model))
        .drop("_url", "_by_rule")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every stored page."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
