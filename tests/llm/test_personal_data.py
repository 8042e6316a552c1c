"""Strict rules against plain patterns, and what the trees add to them. All names and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from civicpulse.llm import personal_data, queries
from tests.conftest import tables_dir

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn_sum(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d)) for i, d in enumerate(reversed(digits)))


def fits(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in match.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0, "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def plain_spans(text: str | None) -> str:
    found = ((kind, m) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or ""))
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found if fits(kind, m.group()))


def card(rng: random.Random) -> str:
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return digits + next(d for d in "0123456789" if luhn_sum(digits + d) % 10 == 0)


ODD = [
    None, "", "a@b", "a@b@c.d", "é.x@y.zz, x.@a-b.c.d._q@r.s", "\U0001f697 x@y.z", "1.2.3.4.5.6.7.8", "001.002.003.0255 1.2.3.256", "1..2.3.4",
    "+1 (2) 3456-789 0", "+1(((", "4111 1111-1111 1111", "4111111111111111-", "4111111111111112", "9" * 5000, "a" * 5000 + "@", ("x@y.zz " * 500),
    "+49 30 1234567 and 4111  1111", "a_b%c+d@e.f.", "@x.y z@", "\x00x@y.z\n+12 345 678 9\n",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    ip = lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4))
    makers = [phone, ip, lambda: card(rng), lambda: f"user{rng.randint(1, 99)}@mail.example.com", lambda: f"on 2018-{rng.randint(10, 12)}-11 we", lambda: str(rng.randint(1, 9999999))]
    plain = [f"Some words {rng.choice(makers)()} follow {rng.choice(makers)()} here." for _ in range(600)]
    # The phone number's pattern runs on into the card number, so no strict rule finds either.
    glued = [f"Ask {phone()} {card(rng)} for more" for _ in range(5)]
    return ODD + plain + glued


def test_strict_spans_and_what_is_added(spark, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, match string").repartition(4)
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].strict_spans == plain_spans(text), text
        counts = [found[i][f"n_{kind}"] for kind in personal_data.KINDS]
        assert counts == [plain_spans(text).count(f"{kind}:") for kind in personal_data.KINDS]
        assert set(filter(None, found[i].strict_spans.split(","))) <= set(found[i].spans.split(","))
    for i in range(len(texts) - 5, len(texts)):
        number = texts[i].index(" for") - 16
        assert found[i].spans == f"card:{number}:{number + 16},phone:4:{number - 1}", texts[i]
    added = sum(found[i].spans != found[i].strict_spans for i in range(len(ODD), len(texts) - 5))
    assert added <= 6


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "no data"), (1, "no data"), (None, None)], "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in personal_data.find_personal_data(rows).collect()))) == [
        "(1, 0, 0, 0, 0, '', '')", "(1, 0, 0, 0, 0, '', '')", "(None, 0, 0, 0, 0, '', '')"]
    assert personal_data.find_personal_data(rows.limit(0)).collect() == []


def test_the_documents_table(spark):
    import hashlib

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir('odd')}/documents.parquet").collect()}
    for r in queries.personal_data_spans(spark, tables_dir("odd")).collect():
        assert r.base_sha256 == hashlib.sha256(plain_spans(texts[r.doc_id]).encode()).hexdigest()
