from __future__ import annotations

import random
import time
from collections import Counter
from math import log2

import pytest

from loadwarden.llm.secrets import find_secrets, highest_entropy, secret_spans

# All credentials here are made up for the tests.
KEY = "AKIA" + "Q7" * 8
HEX = "0f" * 16


@pytest.mark.parametrize("seed", range(5))
def test_entropy_equals_counting_each_window(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice("abcdefgh0123"[: 2 + 3 * seed]) for _ in range(20 + 30 * seed))
    bits = lambda w: -sum(n / 20 * log2(n / 20) for n in Counter(w).values())
    assert highest_entropy(text, 20) == pytest.approx(max(bits(text[i : i + 20]) for i in range(len(text) - 19)))


@pytest.mark.parametrize("before", ["auth=", "k=", "sha=", "key_", "id-x_"])
def test_a_name_before_a_value_does_not_hide_it(before):
    rng = random.Random(4)
    for digits, n in (("0123456789abcdef", 28), ("0123456789ABCDEF", 40)):
        values = ["".join(rng.choice(digits) for _ in range(n)) for _ in range(200)]
        alone = [v for v in values if secret_spans(v, frozenset())]
        assert len(alone) > 190
        for value in alone:
            (start, _, end), = secret_spans(f"see {before}{value} here", frozenset())
            assert start <= 4 + len(before) and end == 4 + len(before) + n


def test_letters_in_mixed_case_and_padding():
    found = lambda text: [(a, b) for a, _, b in secret_spans(text, frozenset())]
    assert found("k=kJqsPfLmZgxVbHcTnwYdRuEo") == [(2, 26)]
    assert found("k=kJ8sPq2LmZ7xVb4NcT9wYd==") == [(2, 26)]
    assert found("getElementsByClassNameAndValue(thisisaverylongwordwithoutdigits)") == []


def test_finds_each_form_and_nothing_else(spark):
    random_text = "kJ8sPq2LmZ7xVb4NcT9wYd3R"
    rows = [
        (0, f"é Password = 'hunter2hunter2' {KEY} {HEX}"),
        (1, "token: short; the secret is out; 12345678901234567890123"),
        (2, f"see {random_text} here"),
        (3, "id 123e4567-e89b-12d3-a456-426614174000 and thisisaverylongwordwithoutdigits"),
        (4, None),
        (5, ""),
        (6, f"api_key={random_text}"),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, secrets string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert got[0] == [("assign", 2, 28), ("access", 30, 50), ("hex", 51, 83)]
    assert got[2] == [("entropy", 4, 28)]
    assert got[6] == [("assign", 0, 32)]
    assert all(got[i] == [] for i in (1, 3, 4, 5))
    allowed = find_secrets(docs, allowed=[random_text]).where("doc_id = 2").first()
    assert allowed.secrets == []
    assert find_secrets(docs.limit(0)).collect() == []


def plain_forms(text):
    """The base forms, a character at a time."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    take = lambda at, allowed: next((i for i in range(at, len(text)) if text[i] not in allowed), len(text))
    skip = lambda at, allowed: at + 1 if text[at : at + 1] and text[at] in allowed else at

    def assign(at):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(name)].lower() == name and text[at : at + len(name)].isascii():
                sign = take(skip(at + len(name), "\"'"), " ")
                if text[sign : sign + 1] in (":", "="):
                    value = skip(take(sign + 1, " "), "\"'")
                    return value, take(value, letters + "+/_.=-")
        return at, at

    access = lambda at: (at, take(at + 4, letters[:26] + letters[52:]) if text.startswith("AKIA", at) else at)
    digits = lambda at: (at, take(at, "0123456789abcdef"))
    found = []
    for kind, (form, least, shortest) in enumerate(((assign, 8, 1), (access, 16, 5), (digits, 32, 1))):
        at = 0
        while at < len(text):
            start, end = form(at)
            if end - start < shortest:
                at += 1
                continue
            if end - start >= least:
                found.append((at, kind, end))
            at = end
    return sorted(found)


def test_base_forms_equal_a_plain_search():
    rng = random.Random(9)
    parts = ["password", "PassWd", "secret", "token", "api_key", "apikey", "ſecret", "=", ": ", "'", '"', " ", "é", "hunter2", "hunter2x", KEY[:12], KEY, "AKIA", HEX, HEX[:20], "ab", "G", "\n", "-", "."]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 16)))
        assert [s for s in secret_spans(text, frozenset()) if s[1] < 3] == plain_forms(text), text


def test_a_long_text_full_of_secrets_takes_seconds():
    rng = random.Random(3)
    value = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24))
    text = " ".join(f"token={value()} {value()}" for _ in range(20_000))
    began = time.process_time()
    found = secret_spans(text, frozenset())
    assert len(text) > 1_000_000 and len(found) > 35_000 and time.process_time() - began < 20
