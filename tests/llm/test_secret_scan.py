"""Secret spans against the expressions run over whole texts. All credentials are made up for these tests."""

import random
import re

import numpy as np
import pytest

from ledgerlark.llm.automaton import Automaton
from ledgerlark.llm.secret_scan import BASE_RULES, MORE_RULES, find_secrets, redact_secrets

NAMED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
SCHEMA = "doc_id long, text string, spans string"


def by_expressions(text):
    found = [(m.start(), 0, "assign", m.end()) for m in NAMED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def texts_with_secrets(seed):
    rnd = random.Random(seed)
    parts = ["password", "PassWD", "api_key", "apikey", "token", "ſecret", "secret", "toKen", '"', "'", " ", "  ", ":", "=", "abc", "abcdef", "x.y/z+=",
             "AKIA", "AKIA" + "Q7" * 8, "Q7Q7", "0123456789ab", "deadbeef" * 3, "é", "🙂", "\n", "word"]
    return [None, "", "token=" + "a" * 5, "token=" + "a" * 6, "password: " * 9 + "x" * 9, "f" * 100_000, *("".join(rnd.choices(parts, k=rnd.randint(1, 60))) for _ in range(1500))]


def test_base_rules(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts_with_secrets(1))]
    got = find_secrets(spark.createDataFrame([*rows, rows[3]], SCHEMA), rules=BASE_RULES).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert [tuple(s) for s in r.spans] == by_expressions(rows[r.doc_id][1] or ""), rows[r.doc_id][1]
    assert find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []


def test_further_kinds_leave_base_spans_alone(spark):
    made_up = {"github": "ghp_" + "a1B2" * 9, "slack": "xoxb-" + "12-ab" * 4, "google": "AIza" + "x_Y-9" * 7, "jwt": "eyJhbGciOi1.eyJzdWIiOi2.c2lnbmF0dXJl",
              "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMIIabc+/=\n-----END RSA PRIVATE KEY-----"}
    rows = [(i, f"é {t} token = {t}", kind) for i, (kind, t) in enumerate(made_up.items())]
    for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect():
        _, text, kind = rows[r.doc_id]
        assert [(s.start, s.end) for s in r.spans if s.kind == kind] == [m.span() for m in re.finditer(re.escape(made_up[kind]), text)]
        assert [tuple(s) for s in r.spans if s.kind in ("assign", "access", "hex")] == by_expressions(text)


def test_redaction(spark):
    rows = [(1, "é password=abcdef1 end", "clash"), (2, None, None), (3, "plain", ""), (4, "token=" + "0a" * 20 + " " + "0b" * 12, ""), (3, "plain", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = redact_secrets(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "é [secret] end", "clash"), *rows[1:3], (4, "[secret] [secret]", ""), rows[4]], key=str)


def test_automaton_ends_of_matches():
    patterns = ["ab+c", "(?i:key)=[0-9]{2}", "a(?:b|cd)*e", "bb"]
    automaton, rnd = Automaton(patterns), random.Random(2)
    for step in (1, 3, 64):
        for _ in range(100):
            text = "".join(rnd.choices(["a", "b", "c", "cd", "e", "Key=", "1", "kEY"], k=rnd.randint(0, 60)))
            want = {}
            for end in range(1, len(text) + 1):
                rules = sum(1 << i for i, p in enumerate(patterns) if any(re.fullmatch(p, text[a:end]) for a in range(end)))
                if rules:
                    want[end - 1] = rules
            at, rules = automaton.scan(np.frombuffer(text.encode(), np.uint8), step)
            assert dict(zip(at.tolist(), rules.tolist(), strict=True)) == want, text


def test_stretches_hold_whole_matches():
    patterns = ["ab+c", "(?i:key)=[0-9]{2,}", "a(?:b|cd)*e", "b{3,}", "c(?:a*d)?"]
    automaton, rnd = Automaton(patterns), random.Random(3)
    for step in (1, 3, 64):
        for _ in range(200):
            text = "".join(rnd.choices(["a", "b", "bb", "c", "cd", "e", "Key=", "12", "kEY", "-"], k=rnd.randint(0, 60)))
            got = {i: [] for i in range(len(patterns))}
            for i, starts, ends in automaton.stretches(np.frombuffer(text.encode(), np.uint8), step):
                for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                    got[i] += [(a + m.start(), a + m.end()) for m in re.finditer(patterns[i], text[a:b])]
            assert got == {i: [m.span() for m in re.finditer(p, text)] for i, p in enumerate(patterns)}, text
    with pytest.raises(ValueError, match="left out"):
        Automaton(["a*b"])


def test_every_rule_against_its_expression(spark):
    rnd = random.Random(4)
    parts = ["ghp_", "gho_", "xoxb-", "AIza", "eyJ", ".", "eyJhbGciOi1", "AKIA", "token=", "a1B2" * 9, "0a1b2c3d" * 3, "12-ab", "-----BEGIN ", "RSA ", "PRIVATE KEY-----",
             "-----END ", "\n", " ", "é", "🙂", "Q7Q7", "abcdefgh"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 60))) for _ in range(3000)]
    texts.append("-----BEGIN PRIVATE KEY-----\n" + "MIIabc+/=\n" * 20_000 + "-----END PRIVATE KEY----- é token=abcdef")
    rules = BASE_RULES + MORE_RULES
    for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        want = sorted((m.start(), i, m.end()) for i, rule in enumerate(rules) for m in re.finditer(rule.pattern, texts[r.doc_id], re.ASCII) if len(m[rule.group]) >= rule.least)
        assert [tuple(s) for s in r.spans] == [(rules[i].kind, a, b) for a, i, b in want], texts[r.doc_id]
