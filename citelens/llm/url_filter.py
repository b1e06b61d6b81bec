"""Allow or block urls: host and path rules first, a character language model for the rest.

The urls that rules decide train two variable-order Markov models of characters, one of allowed
and one of blocked urls.  They leave out the part that the rule names, so the models learn from
what else such urls have in common.  A longer context is trusted as far as it was seen and otherwise gives
way to the next shorter one.  A url's score is its log-likelihood difference per character, and
the threshold is calibrated on decided urls that were held out of training.

Everything is a join or an aggregation over windows of ``ORDER`` characters, of which a corpus
has few distinct ones, so scoring a url costs one lookup per character.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.llm.stored import stored

ORDER = 5
#: Weight of the shorter context against the uses of a longer one.
BACKOFF = 2.0
#: One in so many hosts is held out for calibration.
HELD_OUT = 5
START = "\u0002"


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains and the start of a path, as in ``example.net/en/``."""
    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(
            path, F.lit(slash + rest))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^([^/?#]*+)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*+([^?#]*+)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``rule, verdict`` of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        chosen = F.when(rule.fits(host, path), F.struct(
            F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _unnamed(host: Column, path: Column, rule: Column) -> Column:
    """Host and path without what the rule names of them."""
    name = F.coalesce(F.instr(rule, "/") - 1, F.lit(0))
    rest = F.coalesce(F.length(rule) - name, F.lit(0))
    return F.concat(F.substring(host, F.lit(1), F.length(host) - name),
                    F.substring(path, rest + 1, F.length(path)))


def _windows(text: Column) -> Column:
    """The characters of a text, each with the ``ORDER - 1`` before it."""
    padded = F.concat(F.lit(START * (ORDER - 1)), text)
    return F.when(F.length(text) > 0, F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(padded, i, F.lit(ORDER))))


def fit_model(counts: DataFrame) -> DataFrame:
    """``window, gain``: how much likelier an allowed url has the last character than a blocked one.

    ``counts`` has every window to be scored with its uses in allowed and blocked urls.
    """
    sums = [F.sum(c).alias(c) for c in ("allow", "block")]
    totals = counts.agg(*sums, F.countDistinct(F.right("window", F.lit(1))).alias("n")).first()
    flat = 1 / max(1, totals["n"] or 1)
    shorter = None
    for size in range(1, ORDER + 1):
        grams = counts.groupBy(F.right("window", F.lit(size)).alias("gram")).agg(*sums)
        if size == 1:
            seen = {c: F.lit(totals[c] or 0) for c in ("allow", "block")}
            prior = {c: F.lit(flat) for c in seen}
        else:
            contexts = grams.groupBy(F.left("gram", F.lit(size - 1)).alias("context")).agg(
                F.sum("allow").alias("allow_seen"), F.sum("block").alias("block_seen"))
            grams = grams.join(contexts, F.left("gram", F.lit(size - 1)) == F.col("context")).join(
                shorter, F.right("gram", F.lit(size - 1)) == F.col("tail"))
            seen = {c: F.col(f"{c}_seen") for c in ("allow", "block")}
            prior = {c: F.col(f"{c}_prior") for c in seen}
        likely = [((F.col(c) + BACKOFF * prior[c]) / (seen[c] + BACKOFF)).alias(f"{c}_prior")
                  for c in ("allow", "block")]
        shorter = stored(grams.select(F.col("gram").alias("tail"), *likely), f"url-model-{size}")
    return shorter.select(F.col("tail").alias("window"),
                          (F.log("allow_prior") - F.log("block_prior")).alias("gain"))


def _calibrate(decided: DataFrame) -> float:
    """The score that separates held-out urls best, counting both verdicts alike.

    ``decided`` has ``score, verdict``.  Scores are counted in steps of a hundredth, so at most a
    few thousand sums are gathered.
    """
    step = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")), 2)
    rows = sorted(decided.groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")).collect())
    allowed, blocked = (sum(row[i] for row in rows) for i in (1, 2))
    if not allowed or not blocked:
        return 0.0
    best, threshold, passed, stopped, before = -1.0, 0.0, allowed, 0, rows[0].step
    for at, n_allowed, n_blocked in rows:  # the threshold lies half-way from the step before
        right = passed / allowed + stopped / blocked
        if right > best:
            best, threshold = right, (before + at) / 2
        passed, stopped, before = passed - n_allowed, stopped + n_blocked, at
    return threshold


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (``page_id, url``).

    The score is null where nothing is left of the url, which is blocked unless a rule fits.
    """
    host, path = split_url(F.col("url"))
    urls = stored(pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "decided", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "held", F.pmod(F.xxhash64("host"), F.lit(HELD_OUT)) == 0).withColumn(
        "text", _unnamed(F.col("host"), F.col("path"), F.col("decided.rule"))), "urls")
    # Equal texts are scored once.
    texts = urls.groupBy("text", "held", "decided.verdict").agg(
        F.count("*").alias("uses"))
    windows = stored(texts.select("text", "held", "verdict", "uses", F.explode(
        _windows(F.col("text"))).alias("window")), "url-windows")
    trains = [F.sum(F.when((F.col("verdict") == v) & ~F.col("held"), F.col("uses")).otherwise(0))
              .alias(v) for v in ("allow", "block")]
    model = fit_model(stored(windows.groupBy("window").agg(*trains), "url-counts"))
    scores = stored(windows.join(model, "window").groupBy("text").agg(
        F.avg("gain").alias("score")), "url-scores")
    scored = urls.join(scores, "text", "left")
    threshold = _calibrate(scored.filter("held and decided is not null and score is not null")
                           .select("score", "decided.verdict"))
    own = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", F.col("decided.rule").alias("rule"),
                         F.coalesce("decided.verdict", own).alias("verdict"), "score")
