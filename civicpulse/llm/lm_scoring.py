"""Log-probabilities of texts under an interpolated word model, learned by deleted interpolation.

A word's probability mixes three maximum-likelihood estimates: after the word
before it, on its own, and uniform over the vocabulary. The weight of the
first depends on how often the context was seen. Weights are learned by
expectation-maximisation on counts of texts that were kept out of the
estimates; afterwards the estimates use all training texts.

All words and word pairs count, however rare. There are nearly as many
different pairs as tokens, so they are never rows of a table: a slice of texts
sends each of its pairs once, as sorted and compressed keys, to the task that
counts this share of all keys, and gets their counts in the whole corpus back
in the same order. Texts that are learned from and texts to be scored can thus
be counted together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.stored import stored
from civicpulse.llm.words import batch_words, map_texts, word_hashes

#: Words that occur at least once in so many tokens are sent to every task, as their pairs have shorter keys.
WORD_SHARE = 100_000
#: The pairs of about so many tokens are counted in one task.
PAIR_SHARE = 2_000_000
#: Bytes of text per token, roughly.
TOKEN_BYTES = 6
#: Contexts are put in buckets by the binary logarithm of their count.
BUCKETS = 40
#: Steps per factor e in histograms of how much more probable one estimate makes a word than another.
STEPS = 8
#: No word contains a line break.
END = word_hashes(pa.array(["\n"], pa.large_string())).view(np.int64)[0]
#: An odd multiplier, so that numbers of frequent pairs spread over all shares.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class WordModel:
    """Frequent words, mixture weights, the texts learned from and the stored counts of all given texts' tokens."""

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    pair_weights: np.ndarray
    word_weight: float
    training: DataFrame | None = None
    counted: DataFrame | None = None

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return self.word_weight * counts / max(1, self.tokens) + (1 - self.word_weight) / (self.distinct + 1)

    def pair_weight(self, counts: np.ndarray) -> np.ndarray:
        """The weight of pairs after contexts that were seen so often."""
        return np.where(counts > 0, self.pair_weights[_bucket(counts)], 0.0)


def _bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(counts, 1)).astype(int), BUCKETS - 1)


def _find(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def _token_stream(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes, and per token its row and its place among them; every text ends with ``END``."""
    words = batch_words(batch["text"])
    distinct = np.append(word_hashes(words.distinct).view(np.int64), END)
    ends = words.starts[1:]
    code = np.insert(words.code.astype(np.int64), ends, len(distinct) - 1)
    row = np.insert(words.row.astype(np.int64), ends, np.arange(batch.num_rows))
    return distinct, row, code


def _before(tokens: np.ndarray) -> np.ndarray:
    """What precedes each token. Texts follow each other's ends, and the first one follows the last one's."""
    return np.append(tokens[-1:], tokens[:-1])


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers ordered by the place of their bytes and compressed, as upper bytes are mostly zero."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(kind).reshape(size)


def _packed_keys(ascending: np.ndarray) -> bytes:
    return _packed(np.diff(ascending, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def count_words(training: DataFrame) -> DataFrame:
    """``word`` (hash), ``n`` and ``n_tuning`` over ``text`` and ``tuning`` of the training texts."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        distinct, row, code = _token_stream(batch)
        tuning = batch["tuning"].to_numpy(zero_copy_only=False)[row]
        n = np.bincount(code, minlength=len(distinct))
        n_tuning = np.bincount(code, tuning, len(distinct)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (distinct, n, n_tuning)], ["word", "n", "n_tuning"])

    counted = map_texts(training.select("text", "tuning"), count, "word long, n long, n_tuning long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_tuning").alias("n_tuning"))


def _token_slices(texts: DataFrame) -> DataFrame:
    """Slices of ``doc_id, text, tuning, scored`` as ascending word hashes and each token's place among them."""

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        distinct, row, code = _token_stream(batch)
        distinct = distinct.view(np.uint64)
        order = np.argsort(distinct)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        words, tokens = _packed_keys(distinct[order]), _packed(place[code])
        # Named after its content, a slice has the same name when it is read again.
        name = int.from_bytes(hashlib.blake2b(words + tokens, digest_size=8).digest(), "little", signed=True)
        length = np.bincount(row, minlength=batch.num_rows)
        each = [batch["doc_id"].cast(pa.int64()), pa.array(length), batch["tuning"], batch["scored"]]
        columns = [pa.array([name]), *(pa.ListArray.from_arrays([0, batch.num_rows], x) for x in each), pa.array([words]), pa.array([tokens])]
        return pa.RecordBatch.from_arrays(columns, ["slice", "doc_id", "length", "tuning", "scored", "words", "tokens"])

    schema = "slice long, doc_id array<long>, length array<long>, tuning array<boolean>, scored array<boolean>, words binary, tokens binary"
    return map_texts(texts.select("doc_id", "text", "tuning", "scored"), read, schema)


def _slice_keys(words: np.ndarray, tokens: np.ndarray, frequent: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a slice's words and then of its pairs, the share that counts each, and the place of each token's pair.

    Pairs of frequent words are numbered, others hashed. Each of the three
    kinds has ``2**bits`` shares, and its keys ascend.
    """
    before, known = _before(tokens), _find(frequent, words)
    both = (known[before] >= 0) & (known[tokens] >= 0)
    context, word = words[before[~both]], words[tokens[~both]]
    hashed, hashed_at = np.unique((context << np.uint64(31) | context >> np.uint64(33)) ^ word, return_inverse=True)
    width = max(bits, 2 * len(frequent).bit_length())
    numbers = (known[before[both]] * len(frequent) + known[tokens[both]]).astype(np.uint64)
    numbered, numbered_at = np.unique(numbers * MULTIPLIER & np.uint64(2**width - 1), return_inverse=True)
    place = np.empty(len(tokens), np.int64)
    place[~both] = len(words) + hashed_at
    place[both] = len(words) + len(hashed) + numbered_at
    kinds = ((words, 64), (hashed, 64), (numbered, width))
    share = [(keys >> np.uint64(size - bits)).astype(np.int64) + (kind << bits) for kind, (keys, size) in enumerate(kinds)]
    return np.concatenate([words, hashed, numbered]), np.concatenate(share), place


def _by_row(function: Callable[[dict], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield function(batch.slice(i, 1).to_pylist()[0])
        pa.default_memory_pool().release_unused()

    return task


def _sum_share(asked: pa.Table) -> pa.Table:
    """Answers every slice that sent keys of a share with their counts in all slices."""
    keys = [_unpacked_keys(x.as_py()) for x in asked["keys"]]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([len(x) for x in keys])[:-1]
    answer = asked.select(["slice", "share"])
    for name in ("n", "n_tuning"):
        counts = np.concatenate([_unpacked(x.as_py()) for x in asked[name]])
        total = np.bincount(at, counts).astype(np.int64)[at]
        answer = answer.append_column(name, pa.array([_packed(x) for x in np.split(total, ends)], pa.binary()))
    return answer


def count_tokens(texts: DataFrame, model: WordModel) -> DataFrame:
    """How often each token of ``texts`` and its pair with the one before occur in those that are learned from.

    ``texts`` has ``doc_id, text, tuning, scored``; those with a null
    ``tuning`` teach nothing. A row of the result holds a slice of texts:
    ``doc_id, length, scored`` of each, the counts ``words`` and ``pairs`` of
    their tokens, and a histogram ``bucket, step, n`` of the tuning texts'
    pairs: their share of the context against the word's own probability, by
    the context's count.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // (TOKEN_BYTES * PAIR_SHARE)).bit_length())
    shared = texts.sparkSession.sparkContext.broadcast(replace(model, training=None, counted=None))

    def ask(texts: dict) -> pa.RecordBatch:
        words, tokens = _unpacked_keys(texts["words"]), _unpacked(texts["tokens"])
        keys, share, place = _slice_keys(words, tokens, shared.value.words.view(np.uint64), bits)
        starts = np.flatnonzero(np.diff(share, prepend=-1))
        columns = [pa.array(np.full(len(starts), texts["slice"])), pa.array(share[starts])]
        columns.append(pa.array([_packed_keys(x) for x in np.split(keys, starts[1:])], pa.binary()))
        for some in ([x is not None for x in texts["tuning"]], [x is True for x in texts["tuning"]]):
            times = np.repeat(np.array(some, float), texts["length"])
            n = (np.bincount(tokens, times, len(keys)) + np.bincount(place, times, len(keys))).astype(np.int64)
            columns.append(pa.array([_packed(x) for x in np.split(n, starts[1:])], pa.binary()))
        return pa.RecordBatch.from_arrays(columns, ["slice", "share", "keys", "n", "n_tuning"])

    def take(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = dict(zip(answers["share"].to_pylist(), answers.select(["n", "n_tuning"]).to_pylist(), strict=True))
        answers = [answers[share] for share in sorted(answers)]
        return pa.Table.from_batches([count(x, answers) for i in range(len(texts)) for x in texts.slice(i, 1).to_pylist()], counted)

    def count(texts: dict, answers: list[dict]) -> pa.RecordBatch:
        m = shared.value
        words, tokens = _unpacked_keys(texts["words"]), _unpacked(texts["tokens"])
        place = _slice_keys(words, tokens, m.words.view(np.uint64), bits)[2]
        n, n_tuning = (np.concatenate([_unpacked(x[name]) for x in answers]) for name in ("n", "n_tuning"))
        tuning = np.repeat(np.array([x is True for x in texts["tuning"]]), texts["length"])
        # What the other training texts say of the tuning texts.
        rest = n - n_tuning
        context, word, pair = (rest[x[tuning]] for x in (_before(tokens), tokens, place))
        context, word, pair = (x[context > 0] for x in (context, word, pair))
        with np.errstate(divide="ignore"):
            step = np.round(np.log(pair / context / m.word_probability(word)) * STEPS)
        found = pd.DataFrame({"bucket": _bucket(context), "step": step}).groupby(["bucket", "step"]).size().reset_index(name="n")
        row = {name: [texts[name]] for name in ("doc_id", "length", "scored")}
        row |= {"words": [_packed(n[tokens])], "pairs": [_packed(n[place])]}
        row |= {name: [found[name].tolist()] for name in found}
        return pa.RecordBatch.from_pydict(row, counted)

    numbers = pa.list_(pa.int64())
    counted = pa.schema(
        {"doc_id": numbers, "length": numbers, "scored": pa.list_(pa.bool_()), "words": pa.binary(), "pairs": pa.binary()}
        | {"bucket": numbers, "step": pa.list_(pa.float64()), "n": numbers}
    )
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, 2**bits)
    slices = _token_slices(texts).repartition(tasks, "slice")
    asked = slices.mapInArrow(_by_row(ask), "slice long, share long, keys binary, n binary, n_tuning binary")
    answers = asked.repartition(tasks, "share").groupBy("share").applyInArrow(_sum_share, "slice long, share long, n binary, n_tuning binary")
    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        take,
        "doc_id array<long>, length array<long>, scored array<boolean>, words binary, pairs binary, "
        "bucket array<long>, step array<double>, n array<long>",
    )


def mixture_weight(ratios: np.ndarray, counts: np.ndarray, rounds: int = 50) -> float:
    """The weight of a first estimate that expectation-maximisation finds.

    ``ratios`` says how much more probable it makes events than the second
    estimate does, ``counts`` how often these events occurred.
    """
    weight = 0.5
    for _ in range(rounds if counts.sum() else 0):
        weight = float((counts * weight * ratios / (weight * ratios + 1 - weight)).sum() / counts.sum())
    return min(max(weight, 1e-4), 1 - 1e-4)


def learn(texts: DataFrame, words: DataFrame) -> WordModel:
    """Learns the model from texts and their stored word counts.

    Texts with a null ``tuning`` teach nothing, and ``words`` leaves them out;
    they are only counted with the others, for ``score_learned``.
    """
    total = words.agg(F.sum("n"), F.count("n"), F.sum("n_tuning")).first()
    tokens, distinct, tuning = total[0] or 0, total[1], total[2] or 0
    rest = max(1, tokens - tuning)
    frequent = words.where(F.col("n") * WORD_SHARE >= tokens).toArrow().to_pandas()
    hashes, n = (frequent[c].to_numpy(np.int64) for c in ("word", "n"))
    order = np.argsort(hashes.view(np.uint64))

    # Words: their share of the texts outside the tuning set against the uniform estimate.
    ratio = (F.col("n") - F.col("n_tuning")) / F.lit(rest) * (distinct + 1)
    step = F.when(ratio > 0, F.round(F.log(ratio) * STEPS))
    steps = words.where("n_tuning > 0").groupBy(step.alias("step")).agg(F.sum("n_tuning").alias("n")).toArrow().to_pandas()
    word_weight = mixture_weight(np.exp(steps["step"].astype(float) / STEPS).fillna(0).to_numpy(), steps["n"].to_numpy(float))

    # Pairs: likewise against the word's own probability, for each bucket of contexts.
    weights = np.full(BUCKETS, 1e-4)
    model = WordModel(tokens, distinct, hashes[order], n[order], weights, word_weight, texts.where("tuning is not null"))
    model.counted = stored(count_tokens(texts.withColumn("scored", F.lit(True)), replace(model, tokens=rest)))
    steps = model.counted.select(F.inline(F.arrays_zip("bucket", "step", "n"))).groupBy("bucket", "step").agg(F.sum("n").alias("n"))
    for bucket, found in steps.toArrow().to_pandas().groupby("bucket"):
        weights[int(bucket)] = mixture_weight(np.exp(found["step"].to_numpy(float) / STEPS), found["n"].to_numpy(float))
    return model


def score_texts(documents: DataFrame, words: DataFrame, model: WordModel) -> DataFrame:
    """Scores of any texts, as ``score_learned`` gives them; they are counted with those the model was learned from."""
    known = model.training.select("doc_id", "text", "tuning", F.lit(False).alias("scored"))
    asked = documents.select("doc_id", "text", F.lit(None).cast("boolean").alias("tuning"), F.lit(True).alias("scored"))
    return _scores(count_tokens(known.unionByName(asked), model), model)


def score_learned(model: WordModel) -> DataFrame:
    """Scores of every text given to ``learn``: ``doc_id, n_tokens, n_known, base_score, score``, both scores in log10.

    A null text counts as empty, and repeated rows each get a row.
    """
    return _scores(model.counted, model)


def _scores(counted: DataFrame, model: WordModel) -> DataFrame:
    shared = counted.sparkSession.sparkContext.broadcast(replace(model, training=None, counted=None))

    def score(texts: dict) -> pa.RecordBatch:
        m = shared.value
        word, pair = _unpacked(texts["words"]), _unpacked(texts["pairs"])
        context = _before(word)
        weight = m.pair_weight(context)
        logs = np.log10(weight * pair / np.maximum(context, 1) + (1 - weight) * m.word_probability(word))
        base = np.log10((word + 1) / (m.tokens + m.distinct + 1))
        starts = np.cumsum([0, *texts["length"][:-1]])
        sums = [texts["length"], *(np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), base, logs))]
        columns = [pa.array(texts["doc_id"], pa.int64()), *map(pa.array, sums)]
        rows = pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])
        return rows.filter(pa.array(texts["scored"]))

    columns = counted.select("doc_id", "length", "scored", "words", "pairs")
    return columns.mapInArrow(_by_row(score), "doc_id long, n_tokens long, n_known long, base_score double, score double")
