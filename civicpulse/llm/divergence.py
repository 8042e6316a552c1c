"""How the sources of each language differ in the terms they use.

Every source's term shares are compared with those of each other source of its
language, and with the whole language's to name the terms that set it apart.
All shares are whole billionths, so results are exact and the same everywhere.

Terms are counted in Spark and dealt by hash into parts of bounded size. In a
part, each source has a sorted array of term numbers and counts. For every
unordered pair of sources the two arrays are merged: the shorter gallops
through the longer to find the terms that both have. These, the terms that one
of them has, and those that neither has are priced separately, in both
directions at once, and the parts' prices add up.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.stored import stored
from civicpulse.llm.words import batch_words, map_texts

#: Shares are counted in billionths.
WHOLE = 1_000_000_000
#: About so many counts of terms are compared by one task.
PART_COUNTS = 400_000
#: Terms of the shorter array are looked up in the longer one this many at a time.
BLOCK = 4096
#: Bytes of texts as they count in terms: letters in lower case and everything beyond ASCII; the rest separates terms.
LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


def letters_only(texts: pa.Array) -> pa.Array:
    """Texts with ASCII letters in lower case and a space for every other ASCII character; a null text is empty."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.append(0, np.cumsum(pc.binary_length(values).to_numpy().astype(np.int64)))
    first = np.frombuffer(values.buffers()[1], np.int64)[values.offset] if len(values) else 0
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[first : first + ends[-1]]
    return pa.LargeStringArray.from_buffers(len(values), pa.py_buffer(ends), pa.py_buffer(LETTERS[data]))


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Per language, source and term of a slice: how often it occurs, and in how many documents."""
    words = batch_words(letters_only(batch["text"]), lower=False)
    groups = pa.table({c: pc.fill_null(batch[c].cast(pa.string()), "") for c in ("lang", "source")})
    lang, source = (groups[c].combine_chunks().dictionary_encode() for c in groups.column_names)
    size, sources = max(1, len(words.distinct)), len(source.dictionary)
    group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
    row_terms, n = np.unique(words.row.astype(np.int64) * size + words.code, return_counts=True)
    keys, place = np.unique(group[row_terms // size] * size + row_terms % size, return_inverse=True)
    return pa.table({
        "lang": lang.dictionary.take(pa.array(keys // size // sources)),
        "source": source.dictionary.take(pa.array(keys // size % sources)),
        "term": words.distinct.take(pa.array(keys % size)).cast(pa.string()),
        "n": np.bincount(place, n, len(keys)).astype(np.int64),
        "documents": np.bincount(place, minlength=len(keys)).astype(np.int64),
    })


def term_counts(documents: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, term, n, lang_n, first`` of terms that enough documents of their language have.

    ``lang_n`` is the term's count in the language; ``first`` marks one row per language and term.
    """
    counted = map_texts(documents.select("lang", "source", "text"), _count_terms,
                        "lang string, source string, term string, n long, documents long")
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    same = Window.partitionBy("lang", "term")
    counts = counts.withColumns({
        "lang_n": F.sum("n").over(same),
        "in_documents": F.sum("documents").over(same),
        "first": F.row_number().over(same.orderBy("source")) == 1,
    })
    return counts.where(F.col("in_documents") >= min_documents).drop("documents", "in_documents")


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + WHOLE * (count + 1) // total``, divided in steps so that no product overflows."""
    result, rest = np.zeros(len(counts), np.int64), counts.astype(np.int64) + 1
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, max(1, total))
        result = result * 1000 + step
    return result + 1


def _price(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) ** 2 // other


def common_places(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both sorted arrays of the numbers that both have.

    Each block of the shorter array starts where the last one ended in the
    longer, and steps of doubling size find how far it reaches.
    """
    in_short, in_long, start = [], [], 0
    for begin in range(0, len(short), BLOCK):
        block, step = short[begin : begin + BLOCK], BLOCK
        while start + step < len(long) and long[start + step] < block[-1]:
            step *= 2
        reach = long[start : start + step + 1]
        if not len(reach):
            break
        at = np.searchsorted(reach, block)
        found = np.flatnonzero(reach[np.minimum(at, len(reach) - 1)] == block)
        in_short.append(found + begin)
        in_long.append(at[found] + start)
        start += int(at[-1])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *in_short]), np.concatenate([none, *in_long])


def _compare_sources(table: pa.Table) -> pa.Table:
    """The part's prices of every source against every other of its language."""
    source = table["source"].combine_chunks().dictionary_encode()
    term = table["term"].combine_chunks().dictionary_encode()
    codes, filled = source.indices.to_numpy(), term.is_valid().to_numpy(zero_copy_only=False)
    terms = pc.fill_null(term.indices, -1).to_numpy()
    n, totals = table["n"].to_numpy(), table["total"].to_numpy()
    order = np.lexsort((terms, codes))
    bounds = np.searchsorted(codes[order], np.arange(len(source.dictionary) + 1))
    groups = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        rows = order[begin:end]
        total, rows = int(totals[rows[0]]), rows[filled[rows]]
        groups.append((terms[rows], shares(n[rows], total), shares(np.zeros(1, np.int64), total)))
    found = []
    for (i, a), (j, b) in combinations(enumerate(groups), 2):
        if len(a[0]) > len(b[0]):
            (i, a), (j, b) = (j, b), (i, a)
        (a_terms, a_shares, a_least), (b_terms, b_shares, b_least) = a, b
        in_a, in_b = common_places(a_terms, b_terms)
        absent = len(term.dictionary) - len(a_terms) - len(b_terms) + len(in_a)
        only_a, only_b = np.delete(a_shares, in_a), np.delete(b_shares, in_b)
        a_shares, b_shares = a_shares[in_a], b_shares[in_b]
        found.append((i, j, int(_price(a_shares, b_shares).sum() + _price(only_a, b_least).sum()
                                + _price(a_least, only_b).sum() + absent * _price(a_least, b_least)[0])))
        found.append((j, i, int(_price(b_shares, a_shares).sum() + _price(b_least, only_a).sum()
                                + _price(only_b, a_least).sum() + absent * _price(b_least, a_least)[0])))
    own, other, value = np.array(found, np.int64).reshape(-1, 3).T
    lang = pa.repeat(table["lang"][0], len(own))
    names = source.dictionary
    return pa.table({"lang": lang, "source": names.take(pa.array(own)), "item": names.take(pa.array(other)), "value": value})


def audit_sources(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart, largest values first.

    Rows of part ``pair`` compare a source with each other source of its
    language; those of part ``term`` name up to ``top_terms`` terms that the
    source uses more than its language does. Terms are runs of letters, A-Z in
    lower case, in at least ``min_documents`` documents of the language. A
    value adds up the squared difference of shares over the compared share. A
    null language, source or text counts as empty; repeated rows count again.
    """
    kept = stored(term_counts(documents, min_documents))
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    sources = documents.select(*names).distinct()
    of_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum(F.col("first").cast("long")).alias("terms"))
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    totals = stored(sources.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").select(
        "lang", "source", (F.coalesce("own", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("total"),
        (F.coalesce("lang_total", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("lang_total")))

    parts = kept.count() // PART_COUNTS + 1
    dealt = kept.select("lang", "source", "term", "n", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part"))
    # Every source takes part everywhere, also where it has no term.
    every_part = F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part")
    everywhere = totals.select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), every_part)
    compared = dealt.unionByName(everywhere).join(totals.drop("lang_total"), ["lang", "source"])
    prices = compared.groupBy("lang", "part").applyInArrow(_compare_sources, "lang string, source string, item string, value long")
    pairs = prices.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    billionths = "1 + (cast({} as decimal(19,0)) + 1) * cast(1000000000 as decimal(10,0)) div {}"
    terms = (kept.join(totals, ["lang", "source"])
             .withColumn("p", F.expr(billionths.format("n", "total"))).withColumn("q", F.expr(billionths.format("lang_n", "lang_total")))
             .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))
    largest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(largest).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))
