"""Personal data in texts: strict rules first, then spans that boosted trees select from many candidates.

The strict rules take a whole run of digits and signs and drop it if it doesn't
fit, so they miss a phone number that a card number follows. Candidate
generators propose every stretch that may be an address or a number, also in
such runs and in other spellings; their spans may overlap. Gradient-boosted
trees judge candidates by format and surroundings. They learn from the strict
rules' own finds: a candidate that is one counts as personal, the others don't.
What only the strict rules look at, such as a phone number's plus sign, isn't
among the features, so the trees recognize the same data without it.

Everything is Spark expressions: a text is split once per rule, and only what a
rule matched is looked at further.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.stored import stored

#: Kinds of personal data, in the order of results.
KINDS = ("email", "ip", "card", "phone")


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of personal data, and a text that every match holds."""

    kind: str
    pattern: str
    strict: bool
    holds: str = ""


# The patterns never give back what they took, so that long runs of letters or digits take linear time.
RULES = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True, "@"),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True, "."),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", True),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", True, "+"),
    # Addresses in any script, and with "at" and "dot" written out.
    Rule("email", r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+(?:@|\x20?[\[({]\x20?(?:at|@)\x20?[\])}]\x20?|\x20at\x20)"
                  r"[\p{L}\p{N}-]{1,63}+(?:(?:\.|\x20?[\[({]\x20?(?:dot|\.)\x20?[\])}]\x20?|\x20dot\x20)[\p{L}\p{N}-]{1,63}+)++", False),
    Rule("ip", r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])", False, "."),
    Rule("card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20.-][0-9]{4}){3}|[0-9]{4}[\x20.-][0-9]{6}[\x20.-][0-9]{5})(?![0-9])", False),
    Rule("phone", r"(?<![0-9])\+?[0-9]{0,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{2,4}[\x20.-][0-9]{2,8}(?![0-9])", False),
)
#: Characters before a match that may say what it is, in the languages of the texts.
CONTEXT = 24
CUES = r"(?i)mail|contact|kontakt|phone|call|tel|fax|card|karte|carte|tarjeta|address|adress|server|host|\bip\b"
FEATURES = ("kind_number", "size", "digits", "letters", "groups", "dots", "dashes", "spaces", "brackets", "checksum", "bytes",
            "after_letter", "before_letter", "after_sign", "before_sign", "cue")


def _parts(text: Column, rule: Rule) -> Column:
    """What lies before each match and the match itself, and at last what follows; null where nothing can match."""
    pairs = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"))
    parts = F.transform(pairs, lambda x: F.struct(
        F.length(x["before"]).alias("skipped"), F.right(x["before"], F.lit(CONTEXT)).alias("left"),
        F.left(x["before"], F.lit(1)).alias("first"), x["match"].alias("match")))
    return F.when(F.contains(text, F.lit(rule.holds)), parts) if rule.holds else parts


def _without(text: Column | str, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit of a card number fits the others."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _features(spans: DataFrame) -> DataFrame:
    """Format and surroundings of each match, and whether it fits its strict rule."""
    match, digits = F.col("match"), _without("match", "[^0-9]")
    count = lambda pattern: F.length("match") - F.length(_without("match", pattern))
    few = F.col("digits").between(13, 19)
    octets = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
    measured = spans.withColumns({
        "kind_number": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1,
        "size": F.length("match"), "digits": F.length(digits), "letters": count(r"\p{L}"),
        "groups": F.size(F.split(match, "[^0-9]+")), "dots": count(r"\."), "dashes": count("-"), "spaces": count(" "),
        "brackets": count(r"[\[\](){}]"), "bytes": match.rlike(rf"^{octets}(?:\.{octets}){{3}}\z").cast("int"),
        "after_letter": F.col("left").rlike(r"\p{L}\z").cast("int"), "before_letter": F.col("right").rlike(r"^\p{L}").cast("int"),
        "after_sign": F.col("left").rlike(r"[^\p{L}\s]\z").cast("int"), "before_sign": F.col("right").rlike(r"^[^\p{L}\s]").cast("int"),
        "cue": F.col("left").rlike(CUES).cast("int"),
    })
    measured = measured.withColumn("checksum", F.when(few, _luhn(_without("match", "[^0-9]"))).otherwise(False).cast("int"))
    fits = {"email": F.lit(True), "ip": F.col("bytes") == 1, "card": F.col("checksum") == 1, "phone": F.col("digits").between(9, 15)}
    fit = F.coalesce(*(F.when(F.col("kind") == kind, ok) for kind, ok in fits.items()))
    return measured.withColumn("personal", F.col("strict") & fit)


def find_candidates(found: DataFrame) -> DataFrame:
    """One row per kind and span of each text: place, features, ``personal`` by a strict rule, and ``proposed`` by a generator.

    ``free`` says that no find of a strict rule overlaps it.
    """
    def matched(rule: int) -> Column:
        parts = F.transform(f"rule_{rule}", lambda x: F.struct(F.lit(rule).alias("rule"), x.alias("part")))
        return F.when(F.size(f"rule_{rule}") > 1, parts)

    some = F.flatten(F.array_compact(F.array(*map(matched, range(len(RULES))))))
    # One shuffle, by text, serves all windows and groups that follow.
    rows = found.select("row_id", F.posexplode(some).alias("place", "x")).select("row_id", "place", "x.rule", "x.part.*").repartition("row_id")
    in_order = Window.partitionBy("row_id", "rule").orderBy("place")
    size = F.coalesce(F.length("match"), F.lit(0))
    rules = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.strict).alias("strict")) for r in RULES))
    spans = rows.withColumns({
        "end": F.sum(F.col("skipped") + size).over(in_order), "right": F.lead("first").over(in_order), "of": rules[F.col("rule")],
    }).where("match is not null").select(
        "row_id", "of.*", (F.col("end") - F.length("match")).alias("start"), "end", "match", "left", "right")
    measured = _features(spans).where("personal or not strict")
    single = measured.groupBy("row_id", "kind", "start", "end").agg(
        F.max("personal").alias("personal"), F.max(~F.col("strict")).alias("proposed"), *(F.max(f).cast("double").alias(f) for f in FEATURES))
    by_start = Window.partitionBy("row_id").orderBy("start", "end", "kind")
    before, after = by_start.rowsBetween(Window.unboundedPreceding, -1), by_start.rowsBetween(1, Window.unboundedFollowing)
    overlapped = (F.max(F.when(F.col("personal"), F.col("end"))).over(before) > F.col("start")) | (
        F.min(F.when(F.col("personal"), F.col("start"))).over(after) < F.col("end"))
    return single.withColumn("free", ~F.col("personal") & ~F.coalesce(overlapped, F.lit(False)))


def select_spans(candidates: DataFrame, max_samples: int, precision: float) -> DataFrame | None:
    """``row_id, kind, start, end`` of the free candidates that the trees select; nothing if there is nothing to learn.

    The trees are fitted on at most ``max_samples`` candidates, those whose
    hashed places come first. Each kind then has its own threshold: the lowest
    score from which on at least ``precision`` of all its candidates in the
    texts are finds of a strict rule.
    """
    proposed = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates.where("proposed"))
    proposed = proposed.withColumn("label", F.col("personal").cast("double"))
    sample = stored(proposed.orderBy(F.xxhash64("row_id", "start", "end", "kind")).limit(max_samples).select("features", "label"))
    if sample.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(sample)
    scored = trees.transform(proposed).withColumn("score", F.floor(vector_to_array("probability")[1] * 100).cast("int"))
    scored = stored(scored.select("row_id", "kind", "start", "end", "free", "personal", "score"))
    # At most one row per kind and percent of score.
    steps = scored.groupBy("kind", "score").agg(F.count("*").alias("n"), F.sum(F.col("personal").cast("long")).alias("right"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    reached = steps.withColumn("share", F.sum("right").over(above) / F.sum("n").over(above)).where(F.col("share") >= precision)
    thresholds = reached.groupBy("kind").agg(F.min("score").alias("least"))
    chosen = scored.join(F.broadcast(thresholds), "kind").where("free and score >= least")
    # Selected spans that overlap become one, of the kind with the best score.
    by_start = Window.partitionBy("row_id").orderBy("start", "end", "kind")
    apart = F.coalesce(F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("start"), F.lit(True))
    joined = chosen.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(by_start))
    return joined.groupBy("row_id", "group").agg(
        F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.min("start").alias("start"), F.max("end").alias("end")).drop("group")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.array(*map(F.lit, KINDS))[s["number"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(documents: DataFrame, max_samples: int = 20_000, precision: float = 0.9) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, strict_spans, spans`` of every document.

    The counts and ``strict_spans`` are finds of the strict rules; ``spans``
    has them and what the trees selected, as comma-joined ``kind:start:end`` in
    characters, by kind and start. A null text counts as empty, repeated rows
    each get a row. ``max_samples`` bounds what the trees are fitted on.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rules = {f"rule_{i}": _parts(text, rule) for i, rule in enumerate(RULES)}
    found = stored(documents.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", *(c.alias(n) for n, c in rules.items())))
    candidates = stored(find_candidates(found))
    spans = candidates.where("personal").select("row_id", "kind", "start", "end", F.lit(True).alias("strict"))
    selected = select_spans(candidates, max_samples, precision)
    if selected is not None:
        spans = spans.unionByName(selected.withColumn("strict", F.lit(False)))
    number = (F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1).cast("int")
    span = F.struct(number.alias("number"), "start", "end")
    of_text = spans.groupBy("row_id").agg(
        *(F.count(F.when(F.col("strict") & (F.col("kind") == kind), 1)).alias(f"n_{kind}") for kind in KINDS),
        F.collect_list(F.when(F.col("strict"), span)).alias("strict_spans"), F.collect_list(span).alias("spans"))
    return found.select("row_id", "doc_id").join(of_text, "row_id", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        *(F.coalesce(_listed(F.col(c)), F.lit("")).alias(c) for c in ("strict_spans", "spans")))
