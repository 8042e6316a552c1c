"""Language of texts from several kinds of evidence, joined by Bayes' rule.

The text itself gives likelihoods through character n-grams. The language that
the markup declares, the suffix of the address and the host are weighed by how
they went with the texts' languages across the whole corpus. A host's prior is
smoothed towards its domain's, and that towards the corpus.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from civicpulse.llm.ngrams import character_ngrams
from civicpulse.llm.stored import stored
from civicpulse.llm.words import batch_words, map_texts

SIZES = (1, 2, 3)
BITS = 16
#: N-grams of a text overlap and repeat, so each counts as this share of an independent observation.
INDEPENDENT_SHARE = 0.1
#: So many n-grams of all languages together are added to each one's own, so that rare languages look like the rest.
SMOOTHING = 5000.0
#: Texts are scored in slices of this many bytes, as several numbers per character are needed at once.
SLICE = 3 << 20


def language_tag(declared: Column) -> Column:
    """The primary part of a language tag in lower case; null if it is none."""
    tag = F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), r"^\s*([A-Za-z]{2,3})(?:[-_][\w-]*)?\s*$", 1))
    return F.when(tag != "", tag)


def learn_ngrams(texts: DataFrame, max_texts: int = 4000) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each hashed n-gram in each.

    Languages are all that any text declares. Each is learned from its texts,
    or from about ``max_texts`` of them that a hash of the whole row picks, and
    smoothed towards all languages together.
    """
    tag = language_tag(F.col("declared")).alias("tag")
    tagged = texts.select(tag, "text", F.xxhash64(*texts.columns).alias("chance")).where("tag is not null and text is not null")
    sizes = {row["tag"]: row["count"] for row in tagged.groupBy("tag").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, 1 << BITS), "f4")
    limits = [(tag, int(min(1, max_texts / n) * (2**63 - 1))) for tag, n in sizes.items()]
    shares = texts.sparkSession.createDataFrame(limits, "tag string, below long")
    chosen = tagged.join(F.broadcast(shares), "tag").where(F.col("chance").bitwiseAND(2**63 - 1) <= F.col("below")).select("tag", "text")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch_words(batch["text"])
        tags = batch["tag"].dictionary_encode()
        word, feature = character_ngrams(words.distinct, SIZES, BITS)
        of_row = tags.indices.to_numpy()
        found = []
        for tag in range(len(tags.dictionary)):
            times = np.bincount(words.code[of_row[words.row] == tag], minlength=len(words.distinct))
            found.append(np.bincount(feature, times[word], 1 << BITS).astype(np.int64))
        tag, feature = np.nonzero(np.stack(found))
        columns = [tags.dictionary.take(pa.array(tag)), pa.array(feature), pa.array(np.stack(found)[tag, feature])]
        return pa.RecordBatch.from_arrays(columns, ["tag", "feature", "n"])

    counted = map_texts(chosen, count, "tag string, feature long, n long", SLICE).groupBy("tag", "feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 1 << BITS))
    place = pc.index_in(counted["tag"], pa.array(languages, counted["tag"].type)).to_numpy()
    counts[place, counted["feature"].to_numpy()] += counted["n"].to_numpy()
    together = counts.sum(axis=0) + 0.1
    counts += SMOOTHING * together / together.sum()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype("f4")


def _text_likelihoods(texts: DataFrame, keys: list[str], languages: list[str], logs: np.ndarray) -> DataFrame:
    """``keys`` and ``likelihood``, the log-likelihood of a text per language; null without letters."""
    shared = texts.sparkSession.sparkContext.broadcast(logs)
    schema = texts.select(*keys).schema.add("likelihood", ArrayType(DoubleType()))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch_words(batch["text"])
        word, feature = character_ngrams(words.distinct, SIZES, BITS)
        of_word = [np.bincount(word, log[feature], len(words.distinct)) for log in shared.value]
        rows = np.stack([np.bincount(words.row, x[words.code], batch.num_rows) for x in of_word], axis=1)
        written = np.diff(words.starts) > 0
        offsets = pa.array(np.append(0, np.cumsum(written * rows.shape[1])), pa.int32())
        values = pa.ListArray.from_arrays(offsets, pa.array((rows[written] * INDEPENDENT_SHARE).ravel()), mask=pa.array(~written))
        return pa.RecordBatch.from_arrays([*(batch[k] for k in keys), values], [*keys, "likelihood"])

    return map_texts(texts.select(*keys, "text"), score, schema, SLICE)


def _counts(scored: DataFrame, key: str, size: int) -> DataFrame:
    """For each value of ``key``, how many texts look like each language."""
    sums = [F.sum((F.col("guess") == i).cast("double")) for i in range(size)]
    return scored.where(F.col(key).isNotNull() & F.col("guess").isNotNull()).groupBy(key).agg(F.array(*sums).alias(f"{key}_n"))


def identify(texts: DataFrame, keys: list[str], strength: float = 20.0, max_texts: int = 4000) -> DataFrame:
    """Language of every text: ``keys``, ``language``, ``probability`` and ``identified``.

    ``texts`` has ``text``, ``declared`` (a language tag), ``suffix`` (of the
    address), ``domain`` and ``host``; any may be null and then says nothing.
    ``strength`` is how many texts a parent's distribution counts as. A text
    without words has no language and isn't identified, nor is one whose best
    language has a probability of less than a half. If the texts are too few to
    learn any language from, those with words count as identified, and their
    language is the declared one.
    """
    languages, logs = learn_ngrams(texts, max_texts)
    size = len(languages)
    if not size:
        written = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        return texts.select(*keys, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), written.alias("identified"))
    evidence = ["declared", "suffix", "domain", "host"]
    tagged = texts.withColumn("declared", language_tag(F.col("declared")))
    likely = F.when(F.col("likelihood").isNotNull(), F.array_position("likelihood", F.array_max("likelihood")).cast("int") - 1)
    scored = stored(_text_likelihoods(tagged, keys + evidence, languages, logs).withColumn("guess", likely))
    overall = scored.where("guess is not null").groupBy("guess").count().collect()
    total = [1.0 + sum(row["count"] for row in overall if row["guess"] == i) for i in range(size)]
    everywhere = F.array(*[F.lit(n / sum(total)) for n in total])

    joined = reduce(lambda found, key: found.join(_counts(scored, key, size), key, "left"), evidence, scored)
    nothing = F.array_repeat(F.lit(0.0), size)

    def smoothed(counts: Column, parent: Column) -> Column:
        seen = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, parent, lambda n, p: (n + p * strength) / (seen + strength))

    def given_language(counts: Column) -> Column:
        # How often texts of each language come with this value; of unseen pairs one is assumed.
        return F.zip_with(counts, F.array(*map(F.lit, total)), lambda n, all_texts: (n + 1) / (all_texts + size))

    fused = (
        joined.withColumn("prior", smoothed(F.coalesce("domain_n", nothing), everywhere))
        .withColumn("prior", smoothed(F.coalesce("host_n", nothing), F.col("prior")))
        .withColumn("by_declared", given_language(F.coalesce("declared_n", nothing)))
        .withColumn("by_suffix", given_language(F.coalesce("suffix_n", nothing)))
    )
    parts = [
        F.get("likelihood", F.lit(i))
        + F.log(F.get("prior", F.lit(i)))
        + F.when(F.col("declared").isNull(), 0.0).otherwise(F.log(F.get("by_declared", F.lit(i))))
        + F.when(F.col("suffix").isNull(), 0.0).otherwise(F.log(F.get("by_suffix", F.lit(i))))
        for i in range(size)
    ]
    best = F.array_max("evidence")
    share = 1 / F.aggregate("evidence", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    named = F.get(F.array(*map(F.lit, languages)), F.array_position("evidence", best).cast("int") - 1)
    return (
        fused.withColumn("evidence", F.when(F.col("guess").isNotNull(), F.array(*parts)))
        .select(*keys, named.alias("language"), share.alias("probability"))
        .withColumn("identified", F.coalesce(F.col("probability") >= 0.5, F.lit(False)))
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text and evidence of web pages given as ``page_id, url, html``; a url that can't be read says nothing."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\slang\s*=\s*[\"']?([\w-]+)", 1)
    text = F.regexp_replace("html", r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    named = F.when(host != "", host)
    return pages.select(
        "page_id",
        text.alias("text"),
        declared.alias("declared"),
        F.regexp_extract(named, r"\.([^.]+)$", 1).alias("suffix"),
        F.regexp_extract(named, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        named.alias("host"),
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Text and evidence of documents: their declared language, and their source as host."""
    none = F.lit(None).cast("string")
    return documents.select(
        "doc_id", "text", F.col("lang").alias("declared"), none.alias("suffix"), none.alias("domain"), F.col("source").alias("host")
    )
