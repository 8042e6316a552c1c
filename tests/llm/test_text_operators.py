"""Corpus operators against plain readings of their rules, on texts made up for the test."""

from __future__ import annotations

import collections
import glob
import gzip
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicpulse.llm import decontamination, language, lm_scoring, ngram_join, packing, quality, suffix_dedup, token_counts, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string"
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards pack boxes of old Émile's jam".split()
PASSAGE = "Every witness heard the long bell twice before the harbour lamps went out that night."


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, len(WORDS), n), rng.integers(0, 50, n), strict=True)) + "."


#: Null, empty, blank, short, repeated, very long and near-equal texts, with a column named like a result.
TEXTS = [
    None, "", " \n\t", "one", prose(1, 200), prose(1, 200), prose(1, 200).replace("fox", "FOX") + " end",
    f"{prose(2, 90)} {PASSAGE} {prose(3, 90)}", f"{prose(4, 80)}\n{PASSAGE}", "go go go " * 300, prose(5, 30_000), "Menu | Home | About | Help",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", "hot", len(text or ""), "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(documents):
    found = {r.doc_id: r for r in quality.quality_verdicts(documents).collect()}
    for i, text in enumerate(TEXTS):
        words = words_of(text)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated)), i
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert found[4].kept and found[10].kept and not found[9].kept and not found[11].kept


def test_menu_lines_go_before_the_verdict(spark):
    text = "Home | News | Sport | Help\n" + prose(1, 60) + "\nClick here to go on."
    (row,) = quality.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.clean_text == prose(1, 60) and row.accepted


def test_boilerplate_in_four_languages_is_told_from_prose(spark):
    furniture = ["All rights reserved.", "Alle Rechte vorbehalten.", "Zum Inhalt springen.", "TOUS DROITS RÉSERVÉS.", "Cliquez ici.",
                 "Lire la suite...", "Política de privacidad.", "Haz clic aquí."]
    kept = ["She wrote about her blog in May.", "They assign individual tasks.", "Wir gehen nach oben.", "Il lira la suiterie.", ""]
    text = "\n".join(line for pair in zip(furniture, kept + kept, strict=False) for line in pair)
    (row,) = quality.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.clean_text.split("\n") == (kept + kept)[: len(furniture)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=4), max_size=12), st.lists(st.text("abc", min_size=1, max_size=4), max_size=12), st.text("abc", max_size=12))
def test_longest_match_counts_equal_greedy_splitting(initial, inner, word):
    count, at = 0, 0
    while at < len(word):
        ends = [e for e in range(len(word), at, -1) if word[at:e] in (inner if at else initial)]
        if not ends:
            count = 0
            break
        count, at = count + 1, ends[0]
    assert token_counts.LongestMatchCounter(initial, inner).count(word) == count


def test_words_can_begin_with_inner_pieces(spark):
    texts = spark.createDataFrame([(1, "ab ñab ñ"), (2, "b東b x")], "doc_id long, text string")
    found = token_counts.token_counts(texts, ["▁", "▁a"], ["ñ", "ab", "b", "東"]).collect()
    assert {(r.doc_id, r.n_tokens, r.n_unknown) for r in found} == {(1, 2 + 3 + 2, 0), (2, 4 + 1, 1)}
    (row,) = token_counts.token_counts(spark.createDataFrame([(1, "ñu êta çok ßa")], texts.schema), *token_counts.read_pieces()).collect()
    assert row.n_unknown == 0


def test_packing_places_every_token_once(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for text in TEXTS]
    pieces = packing.pack_documents(documents, capacity=256).collect()
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert (p.doc_tokens, p.ids_crc32) == (len(ids[p.doc_id]), zlib.crc32(part.tobytes()))
        by_document[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for parts, size in [(by_document[i], len(ids[i])) for i in range(len(TEXTS))] + [(s, None) for s in by_sequence.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == size if size else at <= 256


def test_tokenizing_takes_a_small_multiple_of_the_text():
    texts = pa.array([f"{i % 97} little wizards " * 50 for i in range(10_000)])
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tracemalloc.start()
    ids, starts = tokenizer.texts(texts, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(starts) == 10_001 and starts[-1] == len(ids)
    assert peak < 4 * texts.nbytes


def test_repeated_passages_equal_a_plain_search(documents):
    found = {r.source.doc_id: r for r in suffix_dedup.remove_repeats(documents, buckets=5).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for j, string in enumerate(strings):
            if string in seen:
                gone[j : j + 50] = True
        seen.update(strings)
        kept = bytes(b for b, out in zip(data, gone, strict=False) if not out)
        row = found[i]
        assert (bytes(row.kept), row.n_removed, row.n_spans) == (kept, int(gone.sum()), int((np.diff(gone.astype(int)) < 0).sum())), i


def test_copies_are_told_without_their_text(spark):
    rows = [(i, f"{prose(1, 60)} {PASSAGE}") for i in range(4)]
    shared = suffix_dedup._shared_anchors(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    # The first one needs nothing, as all others are repeated as a whole; odd numbers say so.
    assert {row.doc_id for row in shared} == {1, 2, 3}
    assert all(number % 2 for row in shared for number in row.around)


def groups_by_all_pairs(texts):
    """Shingle count and smallest linked text of each text, by comparing every pair."""

    def shingles(text):
        words = words_of((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in texts]
    similar = [[b for b, y in enumerate(sets) if x and 100 * len(x & y) >= 80 * len(x | y)] for x in sets]
    component, before = list(range(len(texts))), None
    while component != before:
        before = list(component)
        for a, others in enumerate(similar):
            component[a] = min([component[a], *(component[b] for b in others)])
    return {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_near_duplicates_equal_all_pairs(documents):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents).collect()}
    assert found == groups_by_all_pairs(TEXTS)


def test_near_duplicates_in_a_large_group_around_the_limit(spark):
    chance, original = np.random.default_rng(5), prose(1, 120).split()
    texts = []
    for i in range(150):
        words = list(original)
        for place in chance.choice(len(words), chance.integers(0, 6), replace=False):
            words[place] = f"changed{i}"
        texts.append(" ".join(words))
    expected = groups_by_all_pairs(texts)
    assert 1 < len({component for _, component in expected.values()}) < len(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(rows).collect()} == expected


def test_groups_are_joined_by_few_verified_pairs(spark, monkeypatch):
    verified, similar = [], ngram_join._similar

    def noted(pairs, *others):
        verified.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(ngram_join, "_similar", noted)
    # Near copies of one text. The first four are similar to all others, which are too different from most of each other.
    chance, original = np.random.default_rng(8), prose(1, 150).split()
    texts = []
    for i in range(400):
        words = list(original)
        for place in chance.choice(len(words), 1 if i < 4 else 2, replace=False):
            words[place] = f"changed{i}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(rows).collect()}
    assert found == groups_by_all_pairs(texts)
    assert sum(verified[1:]) < len(texts)


def test_only_pairs_that_may_be_similar_are_verified(spark, monkeypatch):
    verified, similar = [], ngram_join._similar

    def noted(pairs, *others):
        verified.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(ngram_join, "_similar", noted)
    # Texts of several lengths that share their first half, and one near copy.
    texts = [f"{prose(1, n)} {prose(seed, n)}" for n in (60, 700) for seed in range(2, 12)]
    texts.append(f"{texts[-1]} end")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(rows).collect()}
    assert found == groups_by_all_pairs(texts)
    assert sum(verified) == 1


def test_texts_with_a_common_phrase_are_told_apart_as_they_meet(spark, monkeypatch):
    # Made-up texts of random words around one phrase.
    rng = random.Random(4)
    phrase = " ".join(WORDS[:14])
    rows = [(i, " ".join(str(rng.random()) for _ in range(60)) + " " + phrase) for i in range(25)]
    written = []
    compare = ngram_join._not_too_different
    monkeypatch.setattr(ngram_join, "_not_too_different", lambda pairs, *rest: written.append(pairs.count()) or compare(pairs, *rest))
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.doc_id == r.component_id for r in found)
    assert written == [0, 0]


def test_near_duplicates_with_repeated_rows(spark):
    # Half similar texts, each with its row repeated, and one id with two texts.
    start, one, other = prose(1, 100), prose(2, 30), prose(3, 30)
    rows = [(1, f"{start} {one}")] * 3 + [(2, f"{start} {other}")] * 2 + [(3, f"{start} {one} end"), (3, prose(4, 90))]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1)] * 3 + [(2, 2)] * 2 + [(3, 1), (3, 3)]


def test_leaks_are_found_with_edits(spark, documents):
    benchmark = spark.createDataFrame([(7, PASSAGE), (8, None), (9, "short"), (10, prose(99, 30))], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in decontamination.leaks(documents, benchmark).collect()} == {(7, 7, 0), (8, 7, 0)}
    edited = documents.withColumn("text", F.replace("text", F.lit("harbour lamps"), F.lit("harbor lamp")))
    assert {(r.doc_id, r.edits) for r in decontamination.leaks(edited, benchmark).collect()} == {(7, 2), (8, 2)}


def test_most_leaks_with_as_many_edits_as_allowed_are_found(spark):
    chance = np.random.default_rng(3)
    items, texts = [], []
    for i in range(150):
        # Invented words; the shortest items have 81 bytes.
        item = "".join(chance.choice(list("abcdefghilmnoprstu    "), 81 + i)).replace("  ", " a").strip().ljust(81, "z")
        edited = list(item)
        for _ in range(len(item) // 5):
            place, letter = chance.integers(len(edited)), chance.choice(list("abcdefgh"))
            edited[place : place + chance.integers(2)] = [letter] * chance.integers(2)
        items.append((i, item))
        texts.append((i, f"{prose(i, 20)} {''.join(edited)} {prose(i + 1, 20)}"))
    expected = {i for (i, item), (_, text) in zip(items, texts, strict=True) if decontamination.passage_edits(item.encode(), text.lower().encode())[0] <= len(item) // 5}
    found = decontamination.leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {r.doc_id for r in found.collect() if r.doc_id == r.item_id}
    assert len(expected) > 140 and found <= expected
    for group in (range(50), range(150)):
        assert len(found & set(group)) >= 0.9 * len(expected & set(group))


def test_short_items_are_found_whole(spark):
    texts = [(1, "So: who  ate it?"), (2, "Who\tate it? Nobody."), (3, "Who ate its?"), (4, "xwho ate it?"), (5, "Who ate it?"), (6, "say Why now")]
    items = [(7, "who ate it?"), (8, "why"), (9, " "), (10, "who ate it")]
    found = decontamination.leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.edits, r.end) for r in found.collect()} == {
        (2, 7, 0, 11), (5, 7, 0, 11), (6, 8, 0, 7), (2, 10, 0, 10), (5, 10, 0, 10),
    }


def test_archives_round_trip_and_salvage(spark, scratch_dir):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", (text or "").encode() if text is not None else None) for i, text in enumerate(TEXTS)], "page_id long, url string, payload binary")
    folder = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages, warc.first_copies(pages), folder)
    rows = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), f"sha256:{hashlib.sha256(data).hexdigest()}")
        assert rows[i].record_type == ("revisit" if i == 5 else "response") and rows[i].fault is None

    records = [warc.record(i, "u", bytes([65 + i]) * 300, hashlib.sha256(bytes([65 + i]) * 300).hexdigest(), None, "2020-01-01T00:00:00Z") for i in range(4)]
    for members in (records, [gzip.compress(r) for r in records]):
        # A deliberately damaged second record, and a last one that is cut off.
        middle = len(members[1]) * 3 // 4
        broken = members[1][:middle] + b"\0\0\0\0" + members[1][middle + 10 :]
        found = list(warc.read_archive(members[0] + broken + members[2] + members[3][:-30]))
        assert [f.headers.get("warc-record-id") for f in found if not f.fault] == ["<urn:page:0>", "<urn:page:2>"]
        gaps = [f for f in found if f.fault]
        assert (gaps[0].offset, sum(g.length for g in gaps)) == (len(members[0]), len(broken) + len(members[3]) - 30)


def test_word_model_probabilities_sum_to_one(spark):
    texts = spark.createDataFrame([(i, prose(i % 7, 40)) for i in range(60)], "doc_id long, text string")
    training = texts.withColumn("tuning", F.col("doc_id") % 5 == 0)
    words = lm_scoring.stored(lm_scoring.count_words(training))
    model = lm_scoring.learn(training, words)
    known = {w for i in range(7) for w in words_of(prose(i, 40))}
    assert model.distinct == len(known) + 1
    found = {r.doc_id: r for r in lm_scoring.score_texts(texts, words, model).collect()}
    assert all(r.n_known == r.n_tokens == 41 and r.base_score < r.score < 0 for r in found.values())
    # Every known word, the end, and an unknown word.
    counts = np.array([*model.counts, 0])
    assert abs(model.word_probability(counts).sum() - 1) < 1e-9


@pytest.mark.parametrize("share", [10**6, 40])
def test_word_model_uses_all_pairs(spark, monkeypatch, share):
    # With a low share, nearly all words and pairs are too rare to be sent to the tasks.
    monkeypatch.setattr(lm_scoring, "WORD_SHARE", share)
    monkeypatch.setattr(lm_scoring, "PAIR_SHARE", share)
    texts = {i: f"{prose(i % 9, 30)} new{i} the the end" for i in range(50)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    training = rows.where("doc_id < 40").withColumn("tuning", F.col("doc_id") % 5 == 0)
    words = lm_scoring.stored(lm_scoring.count_words(training))
    model = lm_scoring.learn(training, words)
    tokens = {i: ["\n", *words_of(text.replace("É", "\0").lower().replace("\0", "É")), "\n"] for i, text in texts.items()}
    n = collections.Counter(w for i in range(40) for w in tokens[i][1:])
    pairs = collections.Counter(p for i in range(40) for p in zip(tokens[i], tokens[i][1:], strict=False))
    for r in lm_scoring.score_texts(rows, words, model).collect():
        expected = 0.0
        for context, word in zip(tokens[r.doc_id], tokens[r.doc_id][1:], strict=False):
            weight = model.pair_weights[int(np.log2(n[context]))] if n[context] else 0
            expected += np.log10(weight * pairs[context, word] / max(1, n[context]) + (1 - weight) * model.word_probability(n[word]))
        assert abs(r.score - expected) < 1e-6 and r.n_known == sum(n[w] > 0 for w in tokens[r.doc_id][1:])


def test_word_model_moves_few_bytes_per_pair(spark):
    # Invented words in random order, so that hardly any pair occurs twice.
    draw = np.random.default_rng(1)
    texts = [(i, " ".join(f"w{n}" for n in draw.zipf(1.2, 2000) % 50_000)) for i in range(200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumn("tuning", F.when(F.col("doc_id") % 7 != 2, F.col("doc_id") % 7 == 5))
    folder = spark.conf.get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", "/tmp"))
    shuffled = lambda: {path: os.path.getsize(path) for path in glob.glob(f"{folder}/**/blockmgr-*/*/shuffle_*.data", recursive=True)}
    words = lm_scoring.stored(lm_scoring.count_words(rows.where("tuning is not null")))
    before = shuffled()
    model = lm_scoring.learn(rows, words)
    written = sum(size for path, size in shuffled().items() if path not in before)
    assert 0 < written < 15 * 200 * 2001
    found = {r.doc_id: r for r in lm_scoring.score_learned(model).collect()}
    other = {r.doc_id: r for r in lm_scoring.score_texts(rows, words, model).collect()}
    assert found.keys() == other.keys() == set(range(200))
    assert all(abs(found[i].score - other[i].score) < 1e-6 and found[i].n_known == other[i].n_known for i in found)


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, f"{prose(i, 60)} {'awful idiotic' if i % 3 == 0 else 'kind'} {prose(i + 1, 20)}", int(i % 3 == 0)) for i in range(300)]
    texts = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:200]] + [(5000, 1), (201, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_texts(texts, toxicity.train(texts, labels)).collect()}
    assert all((found[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[200:])
    assert found[900] == found[901] and 0 <= found[900] < 0.7


def test_language_evidence_is_fused(spark):
    german = "der die das und nicht ist mit einem schönen Haus über den Bergen"
    english = "the house on the hill and not with that other thing over there"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de-AT", "a.example") for i in range(40)]
    rows += [(100, german, "en", "a.example"), (101, None, "en", "a.example"), (102, "", None, None), (103, english, "??", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in language.identify(language.document_evidence(texts), ["doc_id"]).collect()}
    assert [found[i].language for i in (0, 1, 100, 103)] == ["de", "en", "de", "en"]
    assert not found[101].identified and not found[102].identified and len(found) == len(rows)


def test_rare_languages_are_learned_and_small_tables_kept(spark):
    danish = "huset ligger på bakken og ikke ved siden af den anden gård"
    english = "the house on the hill and not with that other thing over there"
    rows = [(i, f"{english} {i}", "en", None) for i in range(2000)] + [(5000 + i, f"{danish} {i}", "da", None) for i in range(8)]
    texts = language.document_evidence(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = {r.doc_id: r.language for r in language.identify(texts, ["doc_id"], max_texts=100).collect()}
    assert all(found[i] == ("da" if i >= 5000 else "en") for i in found)
    few = texts.where("doc_id < 3").unionByName(texts.where("doc_id = 4").withColumn("text", F.lit(" ")))
    assert {(r.doc_id, r.language, r.identified) for r in language.identify(few, ["doc_id"]).collect()} == {
        (0, "en", True), (1, "en", True), (2, "en", True), (4, None, False),
    }


def test_empty_tables(spark, documents):
    none = documents.where("doc_id < 0")
    benchmark = spark.createDataFrame([(7, PASSAGE)], "item_id long, text string")
    results = [
        quality.quality_verdicts(none), token_counts.token_counts(none, ["a"], ["a"]), packing.pack_documents(none),
        suffix_dedup.remove_repeats(none), ngram_join.near_duplicates(none), decontamination.leaks(none, benchmark),
        language.identify(language.document_evidence(none), ["doc_id"]),
        toxicity.score_texts(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
