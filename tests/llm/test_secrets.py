"""Secrets in assignments. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from wardline.llm.secrets import find_secrets, literal_spans, secret_spans

KEY, MORE = "q7Zp-Xw29fLmT4vB", "8hRk_Yc31nGdS6jE"


@pytest.mark.parametrize("text", [
    f'signing_key = "{KEY}"', f'cfg["signing_key"] = "{KEY}"', f'const passphrase: string = "{KEY}";', f"<passphrase>{KEY}</passphrase>",
    f"passphrase: |\n  {KEY}\nother: 1", f"client.auth(passphrase)\npassphrase = start\nstart = '{KEY}'", f'{{"passphrase": "{KEY}"}}',
    f"PASSPHRASE={KEY}", f"it's that passphrase = '{KEY}', don't tell", f'run("passphrase={KEY}")', f"passphrase := b'{KEY}'",
])
def test_literal_of_a_sensitive_name(text):
    assert [text[a:b] for a, b in literal_spans(text)] == [KEY]


def test_joined_literals_are_all_found():
    text = f'passphrase = "{KEY}" +\n    "{MORE}"'
    assert [text[a:b] for a, b in literal_spans(text)] == [KEY, MORE]


@pytest.mark.parametrize("text", [
    f'title = "{KEY}"', 'passphrase = "changeme"', "The passphrase: it is what you say at the door.", 'passphrase == "q7Zp-Xw29fLmT4vB"',
    "passphrase = passphrase", "a = b\nb = a\npassphrase = a", "passphrase =", 'passphrase = "', "<passphrase></passphrase>", "",
])
def test_other_texts_are_left_alone(text):
    assert literal_spans(text) == []


def test_time_grows_with_the_text():
    for unit in ("passphrase = x\nx = passphrase\n", "\"'", '<auth a="', "key: |\n  a\n", "access['", 'auth: a.b<c> '):
        start = time.process_time()
        secret_spans(unit * (300_000 // len(unit)))
        assert time.process_time() - start < 10, unit


def test_table_of_odd_rows(spark, docs, rows):
    found = find_secrets(docs)
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    assert found.count() == len(rows) and find_secrets(docs.limit(0)).count() == 0


def test_plain_patterns_stay(spark):
    """Counts and places of plain spans against patterns written out for the test."""
    pick, parts = random.Random(3), ["password=", "Token: ", "api_key'='", "abcdef12", "AKIA", "ABCDEFGH12345678", "0123456789abcdef01234567", " ", "\n", '"']
    texts = ["".join(pick.choices(parts, k=30)) for _ in range(60)]
    patterns = {"assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for text in texts:
        want = {(m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text) if len(m[1]) >= least[k]}
        assert {s for s in secret_spans(text) if s[2] != "literal"} == want
