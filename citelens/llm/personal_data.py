"""Find personal data in text with SQL functions: fixed formats first, then learnt contexts.

E-mail addresses, IPv4 addresses, payment cards and phone numbers are found by their format.
So are keys and passwords of an unmistakable form: long runs of letters and digits in turn.  They are
the seeds of a bootstrap: what stands in front of a seed is a lexical pattern, patterns
and the identifiers that follow them form a weighted graph, and a few rounds pass confidence from
identifiers to patterns and back.  Other tokens that look like identifiers and that follow
trusted patterns are reported as well, under the kind ``id``.

The patterns use possessive quantifiers and start only where a match can start, so a long run of
digits or letters costs one pass over it and no recursion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.llm.stored import stored

#: Kinds in the order in which spans are listed.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9]|[0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Tokens of letters and digits, joined by hyphens or slashes, with a digit among the first 21.
IDENTIFIER = r"(?<![A-Za-z0-9/-])(?=[A-Za-z/-]{0,20}[0-9])[A-Za-z0-9]++(?:[/-][A-Za-z0-9]++)*+"
KINDS = [*FORMATS, "id"]
#: Keys: at least 16 letters and digits in one run, with letters between digits.
KEY = r"^(?=[A-Za-z]*+[0-9]++[A-Za-z]++[0-9])[A-Za-z0-9]{16,}$"
#: A name with a sign that gives it a value, as in ``token = "``.
ASSIGNMENT = r"""([A-Za-z_-]++\s*+[=:]\s*+["']?+)$"""

ROUNDS = 4
#: Confidence that a new identifier needs, and pseudo-counts against patterns that are rare.
CONFIDENCE = 0.8
SMOOTHING = 2.0
MIN_DIGITS = 4


def _parts(text: Column, kind: str, pattern: str) -> Column:
    """One struct per match: its number, the length and end of the text before it, and itself."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    parts = F.transform(pieces, lambda x, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("at"), F.length(x["gap"]).alias("gap"),
        F.right(x["gap"], F.lit(60)).alias("before"), x["found"].alias("found")))
    return F.when(F.regexp_like(text, F.lit(pattern)), parts)


def _valid(kind: Column, found: Column) -> Column:
    """Whether a match holds the digits that its kind asks for."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    small = F.forall(F.split(found, r"\."), lambda part: F.regexp_like(
        part, F.lit("^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$")))
    rules = [F.lit(True), small, F.call_function("luhn_check", digits), F.length(digits).between(9, 15),
             (F.length(digits) >= MIN_DIGITS) & (F.length(found) >= 6) | found.rlike(KEY)]
    return reduce(lambda rest, i: F.when(kind == i, rules[i]).otherwise(rest),
                  range(len(rules)), F.lit(False))


def find_mentions(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end, found, before`` for every match of a format or identifier.

    Positions count code points, with ``end`` exclusive; ``kind`` numbers ``KINDS``.
    """
    text = F.col("text")
    patterns = FORMATS | {"id": IDENTIFIER}
    parts = docs.select("doc_id", *(_parts(text, k, p).alias(k) for k, p in patterns.items()))
    rows = parts.select("doc_id", F.explode(F.flatten(F.filter(
        F.array(*KINDS), lambda x: x.isNotNull()))).alias("part")).select("doc_id", "part.*").filter(
        "found is not null").dropDuplicates(["doc_id", "kind", "at"])
    order = Window.partitionBy("doc_id", "kind").orderBy("at").rowsBetween(
        Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(order)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("found")).filter(
        _valid(F.col("kind"), F.col("found"))).select("doc_id", "kind", "start", "end", "found",
                                                      "before")


def _outside_formats(mentions: DataFrame) -> DataFrame:
    """The identifiers that overlap no mention of a fixed format."""
    is_id = F.col("kind") == KINDS.index("id")
    order = Window.partitionBy("doc_id").orderBy("start", "kind")
    reached = F.max(F.when(~is_id, F.col("end"))).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(~is_id, F.col("start"))).over(
        order.rowsBetween(1, Window.unboundedFollowing))
    return (mentions.withColumn("reached", reached).withColumn("ahead", ahead)
            .filter(is_id & (F.coalesce("reached", F.lit(0)) <= F.col("start"))
                    & (F.coalesce("ahead", F.col("end")) >= F.col("end")))
            .drop("reached", "ahead"))


def _pattern(before: Column) -> Column:
    """The name that a mention is the value of, or else the last two words in front of it, in lower
    case and without digits."""
    words = F.regexp_replace(F.regexp_extract(before, r"((?:\S++\s++)?\S*+\s*+\S*)$", 1), "[0-9]+", "0")
    name = F.regexp_replace(F.regexp_extract(before, ASSIGNMENT, 1), r"""[\s"']""", "")
    return F.lower(F.when(name != "", name).otherwise(words))


def score_identifiers(seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """``found, score`` for candidates, from the patterns that they share with the seeds.

    Both tables have ``pattern, found``.  A pattern is as sure as the identifiers behind it on
    average, with ``SMOOTHING`` unsure ones added.  An identifier is as sure as its patterns on
    average over its uses, each judged by the other identifiers behind it, so many contexts alone
    make nothing sure.  Seeds stay sure.
    """
    links = stored(seeds.withColumn("seed", F.lit(1.0)).unionByName(
        candidates.withColumn("seed", F.lit(0.0))).groupBy("pattern", "found").agg(
        F.count("*").alias("uses"), F.max("seed").alias("seed")).filter("pattern <> ''"),
        "pattern-links")
    scores = links.groupBy("found").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        scored = links.join(scores, "found").withColumn("sure", F.col("uses") * F.col("score"))
        patterns = scored.groupBy("pattern").agg(F.sum("uses").alias("all_uses"),
                                                 F.sum("sure").alias("all_sure"))
        trust = (F.col("all_sure") - F.col("sure")) / (F.col("all_uses") - F.col("uses") + SMOOTHING)
        scores = stored(scored.join(patterns, "pattern").groupBy("found").agg(F.greatest(
            F.max("seed"), F.sum(F.col("uses") * trust) / F.sum("uses")).alias("score")),
            "identifier-scores")
    return scores


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every mention in ``docs`` (``doc_id, text``): ``doc_id, kind, start, end, found, score``.

    Mentions of a fixed format have score 1.  Keys (score 1) and learnt identifiers (at least
    ``CONFIDENCE``) have the kind ``id``.  Null and empty texts have none.  Rows with the same id must be copies.
    """
    mentions = stored(find_mentions(docs), "mentions")
    fixed = mentions.filter(F.col("kind") < KINDS.index("id"))
    others = _outside_formats(mentions).withColumn("is_key", F.col("found").rlike(KEY))
    pair = _pattern(F.col("before")).alias("pattern"), "found"
    scores = score_identifiers(fixed.select(*pair).unionByName(others.where("is_key").select(*pair)),
                               others.where("not is_key").select(*pair))
    learnt = others.where("not is_key").join(scores.filter(F.col("score") >= CONFIDENCE), "found").unionByName(
        others.where("is_key").withColumn("score", F.lit(1.0))).drop("is_key")
    found = fixed.withColumn("score", F.lit(1.0)).unionByName(learnt, allowMissingColumns=True)
    return found.select("doc_id", F.get(F.array(*map(F.lit, KINDS)), "kind").alias("kind"), "start",
                        "end", "found", "score")


def list_spans(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` by kind in the given order, then start, joined by commas."""
    chosen = F.array_sort(F.transform(
        F.filter(spans, lambda s: s["kind"].isin(kinds)),
        lambda s: F.struct(F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("n"),
                           s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(
        chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
