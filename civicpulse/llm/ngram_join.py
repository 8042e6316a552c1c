"""Near-duplicate texts by the Jaccard similarity of their word shingles, joined by vertical partitioning.

All shingles have one global order: rare ones first, the more frequent the
later, and equally frequent ones by hash. Two similar texts must share one of the first shingles of each in this order, which
gives candidate pairs. Most of these differ too much, which small bitmaps of the
sets prove. To verify the others, the order is cut into fragments, the
frequent shingles being the last; each fragment's overlap is counted by itself,
and the counts are summed per pair.

Texts with equal shingle sets form a class and are joined as one. The result
needs links only between texts that aren't connected yet. So each member of a
group is first compared with the group's smallest text and with some that chance
picks. Of two groups that this leaves apart, the most alike members are compared
next, and only if they aren't similar all others are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.stored import stored
from civicpulse.llm.words import batch_words, map_texts
from civicpulse.operators.components import connected_components

FRAGMENTS = 8
#: A shingle is frequent if it occurs this often, and at least once in so many shingles; so few enough are.
FREQUENT = 30
FREQUENT_SHARE = 2_000_000
#: With so many texts, picked by chance, each member of a shingle's list is compared first.
PICKED = 2
#: Bits of the filter that tells which texts are candidates; it passes some others, which meet no pair.
FILTER_BITS = 26
#: 64-bit words of the sketches that pairs are tested with as they are made.
SKETCH_WORDS = 8


def shingles(texts: pa.Array, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of each text's distinct shingles of ``n`` words, ordered by both; hashes have 48 bits.

    A shorter text is one shingle, a text without words has none.
    """
    words = batch_words(texts)
    if not len(words.row):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = words.hashes()
    count = np.diff(words.starts)
    mixed = np.zeros(len(hashes), np.uint64)
    left = words.starts[1:][words.row] - np.arange(len(hashes))  # words up to the text's end
    for i in range(n):
        there = np.flatnonzero(left > i)
        mixed[there] = (mixed[there] + hashes[there + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed[there] ^= mixed[there] >> np.uint64(29)
    begins = left >= np.minimum(n, count[words.row])
    mixed = mixed[begins] * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(16)
    # One sort of plain integers, each text's row above the hash.
    both = np.sort(words.row[begins].astype(np.uint64) << np.uint64(48) | mixed)
    both = both[np.append(True, both[1:] != both[:-1])]
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64(2**48 - 1)


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Hashes made fit for adding up."""
    mixed = (hashes + np.uint64(1)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)


def _frequent(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the frequent shingles, ordered, and for each the number of bits of its count.

    Only what repeats within a slice of texts is added up. A shingle that is
    frequent by its share of a large corpus does so, and the counts decide about
    the order only, never about the result.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        distinct, n = np.unique(shingles(batch["text"])[1], return_counts=True)
        distinct, n = distinct[n > 1], n[n > 1]
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["shingle", "n"])

    counts = map_texts(documents.select("text"), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    repeated = stored(counts.where(F.col("n") >= FREQUENT))
    total = repeated.agg(F.sum("n")).first()[0] or 0
    frequent = repeated.where(F.col("n") * FREQUENT_SHARE >= total).toArrow()
    hashes = frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.frexp(frequent["n"].to_numpy()[order].astype(float))[1].astype(np.int8)


def _levels(found: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Where shingles stand in the global order: 0 for those that aren't frequent, then by frequency."""
    hashes, levels = frequent
    if not len(hashes):
        return np.zeros(len(found), np.int64)
    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    return np.where(hashes[at] == found, levels[at], 0)


def _parities(row: np.ndarray, found: np.ndarray, n: np.ndarray) -> pa.Array:
    """For each text's set a bitmap: whether an odd number of its shingles falls on a bit.

    Each shingle that only one of two sets has changes one bit at most, so bitmaps
    never differ in more bits than the sets do in shingles. A bitmap has at least
    as many bits as the set has shingles, in a power of two of 64-bit words, and no
    fewer than a sketch; folded in half it is the one of half the size.
    """
    width = 1 << np.ceil(np.log2(np.maximum(n, 64 * SKETCH_WORDS) / 64)).astype(np.int64)
    begins = np.append(0, np.cumsum(width))
    words = np.zeros(begins[-1], np.uint64)
    word = (found >> np.uint64(6)).astype(np.int64) & (width - 1)[row]
    np.bitwise_xor.at(words, begins[row] + word, np.uint64(1) << (found & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(words.view(np.int64)))


def _classes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class_id``, a hash of the whole shingle set, and ``bits``, its bitmap."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, found = shingles(batch["text"])
        n = np.bincount(row, minlength=batch.num_rows)
        signature = np.zeros(batch.num_rows, np.uint64)
        np.add.at(signature, row, _spread(found))
        columns = [batch["doc_id"].cast(pa.int64()), pa.array(n), pa.array(signature.view(np.int64)), _parities(row, found, n)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "class_id", "bits"])

    schema = "doc_id long, n_shingles long, class_id long, bits array<long>"
    return stored(map_texts(documents.select("doc_id", "text"), sign, schema))


def _shared_firsts(documents: DataFrame, percent: int, frequent: Broadcast) -> DataFrame:
    """``shingle, class_id, n, place, centre, picked`` of those first shingles that several classes have.

    Similar texts have one of their first shingles in common. ``centre`` is the
    class with the fewest shingles among those that share one, ``picked``
    those that follow in an order that is random and differs for every shingle.
    """

    def first(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, found = shingles(batch["text"])
        n = np.bincount(row, minlength=batch.num_rows)
        signature = np.zeros(batch.num_rows, np.uint64)
        np.add.at(signature, row, _spread(found))
        order = np.argsort(row << 6 | _levels(found, frequent.value), kind="stable")
        place = np.arange(len(row)) - (np.cumsum(n) - n)[row]
        # Copies within the slice say nothing new.
        fresh = np.zeros(batch.num_rows, bool)
        fresh[np.unique(signature, return_index=True)[1]] = True
        chosen = fresh[row] & (place < (n - -(-percent * n // 100) + 1)[row])
        row, found, place = row[chosen], found[order][chosen], place[chosen]
        columns = [found.view(np.int64), signature.view(np.int64)[row], n[row].astype(np.int32), place.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["shingle", "class_id", "n", "place"])

    rows = map_texts(documents.select("text"), first, "shingle long, class_id long, n int, place int")
    # One shuffle by shingle serves the window and the removal of copies.
    same = Window.partitionBy("shingle")
    ends = rows.withColumn("low", F.min("class_id").over(same)).withColumn("high", F.max("class_id").over(same))
    centred = ends.withColumn("centre", F.min(F.struct("n", "class_id", "place")).over(same)).where("low < high")
    members = centred.drop("low", "high").dropDuplicates(["shingle", "class_id"])
    shuffled = same.orderBy(F.xxhash64("shingle", "class_id"))
    following = shuffled.rowsBetween(1, PICKED)
    return members.withColumn("picked", F.collect_list(F.struct("n", "class_id", "place")).over(following))


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two entries of a shingle's list leave room for enough shared shingles, if this is the first one.

    Neither text can share more than it has from its place on.
    """
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
    most = F.least(n_a - F.col(f"{a}place"), n_b - F.col(f"{b}place"))
    return most * (100 + percent) >= percent * (n_a + n_b)


def _sketch() -> Column:
    """The set's bitmap folded to ``SKETCH_WORDS`` words."""
    return F.expr(f"""transform(sequence(0, {SKETCH_WORDS - 1}), i -> aggregate(
        sequence(i, size(bits) - 1, {SKETCH_WORDS}), 0L, (word, j) -> word ^ bits[j]))""")


def _sketches_allow(sketch_a: str, n_a: str, sketch_b: str, n_b: str, percent: int) -> Column:
    """Whether two sketches differ in no more bits than similar sets may differ in shingles."""
    differing = sum((F.bit_count(F.col(sketch_a)[i].bitwiseXOR(F.col(sketch_b)[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col(n_a) + F.col(n_b))


def _not_too_different(pairs: DataFrame, representatives: DataFrame, percent: int) -> DataFrame:
    """Those class pairs ``(a, b)`` whose bitmaps differ in no more bits than similar sets may differ in shingles.

    ``unlike`` says how many bits differ for each shingle of both.
    """
    sized = representatives.select("class_id", "n_shingles", "bits")
    both = pairs.join(sized.toDF("a", "n_a", "bits_a"), "a").join(sized.toDF("b", "n_b", "bits_b"), "b")
    a_is_shorter = F.size("bits_a") <= F.size("bits_b")
    both = both.withColumns({
        "short": F.when(a_is_shorter, F.col("bits_a")).otherwise(F.col("bits_b")),
        "long": F.when(a_is_shorter, F.col("bits_b")).otherwise(F.col("bits_a")),
    })
    # The longer bitmap is folded to the size of the shorter one.
    differing = F.expr("""
        aggregate(sequence(0, size(short) - 1), 0, (sum, i) -> sum + bit_count(
            aggregate(sequence(i, size(long) - 1, size(short)), short[i], (word, j) -> word ^ long[j])))""")
    both = both.withColumn("differing", differing).withColumn("both_n", F.col("n_a") + F.col("n_b"))
    allowed = both.where((100 + percent) * F.col("differing") <= (100 - percent) * F.col("both_n"))
    return allowed.select(*pairs.columns, (F.col("differing") / F.col("both_n")).alias("unlike"))


def _most_alike(pairs: DataFrame) -> DataFrame:
    """For any two groups ``in_a`` and ``in_b``, the pair that differs least."""
    groups = F.least("in_a", "in_b").alias("one"), F.greatest("in_a", "in_b").alias("two")
    return pairs.groupBy(*groups).agg(F.min(F.struct("unlike", "a", "b")).alias("pair")).select("pair.a", "pair.b")


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Those pairs ``(a, b)`` that the links don't connect."""
    groups = connected_components(links)
    for side in "ab":
        pairs = pairs.join(groups.toDF(side, f"group_{side}"), side, "left")
    return pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def _similar(pairs: DataFrame, representatives: DataFrame, documents: DataFrame, percent: int, frequent: Broadcast) -> DataFrame:
    """Those of the stored class pairs ``(a, b)`` whose shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class_id")).distinct()
    chosen = wanted.join(representatives, "class_id").select("doc_id")
    slot = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS) + 1
    parts = (
        chosen.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for bucket, bits in zip(parts["bucket"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        bitmap[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    passing = documents.sparkSession.sparkContext.broadcast(bitmap)

    def fragments(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = batch["slot"].to_numpy() - 1
        inside = passing.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0
        batch = batch.filter(pa.array(inside))
        row, found = shingles(batch["text"])
        signature = np.zeros(batch.num_rows, np.uint64)
        np.add.at(signature, row, _spread(found))
        # Equally frequent shingles are ordered by hash, so fragments of the others are ranges of hashes.
        fragment = (found * np.uint64(FRAGMENTS - 1) >> np.uint64(48)).astype(np.int64)
        part = row * FRAGMENTS + np.where(_levels(found, frequent.value) > 0, FRAGMENTS - 1, fragment)
        order = np.argsort(part, kind="stable")
        part, found = part[order], found[order]
        begins = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(part)), pa.int32()), pa.array(found.view(np.int64)))
        columns = [pa.array(signature.view(np.int64)[part[begins] // FRAGMENTS]), pa.array(part[begins] % FRAGMENTS), lists]
        return pa.RecordBatch.from_arrays(columns, ["class_id", "fragment", "shingles"])

    parts = map_texts(documents.select(slot.alias("slot"), "text"), fragments, "class_id long, fragment long, shingles array<long>")
    # One shuffle by class and fragment leaves each once and serves both joins; pairs are small until they meet it.
    sets = parts.groupBy("class_id", "fragment").agg(F.first("shingles").alias("shingles"))
    left, right = (sets.select(F.col("class_id").alias(x), "fragment", F.col("shingles").alias(f"of_{x}")) for x in "ab")
    overlap = (
        pairs.withColumn("fragment", F.explode(F.expr(f"sequence(0L, {FRAGMENTS - 1}L)")))
        .join(left, ["a", "fragment"])
        .join(right, ["b", "fragment"])
        .groupBy("a", "b")
        .agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("shared"))
    )
    sized = representatives.select("class_id", "n_shingles")
    return (
        overlap.join(sized.toDF("a", "n_a"), "a")
        .join(sized.toDF("b", "n_b"), "b")
        .where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared")))
        .select("a", "b")
    )


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents whose sets of five-word shingles have a Jaccard similarity of
    ``percent`` or more are linked; ``component_id`` is the smallest document
    that links lead to. A-Z count as lower case. A null text, or one without
    words, has no shingles and is linked with nothing. Rows that repeat a
    document's id are kept and count as further copies.
    """
    classes = _classes(documents)
    filled = classes.where("n_shingles > 0")
    representatives = stored(filled.groupBy("class_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits")))
    sketches = stored(representatives.select("class_id", _sketch().alias("sketch")))
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent(documents))
    shared = stored(_shared_firsts(documents, percent, frequent))

    # First every member of a shingle's list against a few of them.
    few = shared.select("class_id", "n", "place", F.explode(F.array_append("picked", F.col("centre"))).alias("other"))
    few = few.where("class_id != other.class_id").where(_may_be_similar("", "other.", percent))
    first_is_a = F.col("class_id") < F.col("other.class_id")
    few = few.select(
        F.least("class_id", "other.class_id").alias("a"),
        F.greatest("class_id", "other.class_id").alias("b"),
        F.when(first_is_a, F.col("n")).otherwise(F.col("other.n")).alias("n_a"),
        F.when(first_is_a, F.col("other.n")).otherwise(F.col("n")).alias("n_b"),
    ).distinct()
    few = few.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    few = stored(few.where(_sketches_allow("sketch_a", "n_a", "sketch_b", "n_b", percent)).select("a", "b"))
    compared = stored(_not_too_different(few, representatives, percent))
    links = stored(_similar(compared, representatives, documents, percent, frequent))
    groups = connected_components(links)

    # Then all pairs of a list that this has left in different groups. In a short list all have met by now. Sketches
    # go along into the join, so that pairs of a long list that are too different are never written.
    grouped = shared.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "shingle", "class_id", "n", "place", F.coalesce("component", "class_id").alias("component")
    )
    apart = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    apart = apart.where(F.col("low") < F.col("high")).where(F.col("members") > PICKED + 1)
    grouped = stored(stored(grouped.join(apart.select("shingle"), "shingle")).join(sketches, "class_id"))
    rest = (
        grouped.alias("one")
        .join(grouped.alias("two"), "shingle")
        .where("one.class_id < two.class_id and one.component != two.component")
        .where(_may_be_similar("one.", "two.", percent))
        .where(_sketches_allow("one.sketch", "one.n", "two.sketch", "two.n", percent))
        .select(
            F.col("one.class_id").alias("a"),
            F.col("two.class_id").alias("b"),
            F.col("one.component").alias("in_a"),
            F.col("two.component").alias("in_b"),
        )
        .distinct()
        .join(compared, ["a", "b"], "left_anti")
    )
    rest = stored(_not_too_different(rest, representatives, percent))
    # One link joins two groups, so their other pairs needn't be verified after it.
    closest = stored(_most_alike(rest))
    links = stored(links.unionByName(_similar(closest, representatives, documents, percent, frequent)))
    left = stored(_apart(rest.join(closest, ["a", "b"], "left_anti"), links))
    components = connected_components(links.unionByName(_similar(left, representatives, documents, percent, frequent)))
    members = filled.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id")
    )
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = members.join(smallest, "component").select("doc_id", "n_shingles", "component_id")
    alone = classes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)
