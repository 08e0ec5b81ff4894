"""Secrets, personal data, piece coding and chat escapes against plain Python. All values are made up for the tests."""

import os
import random
import re

import pyarrow as pa
import pytest

from sheaf.llm.chat import escape, format_turn, read_turns, unescape
from sheaf.llm.credentials import RULES, Rule, Scanner
from sheaf.llm.personal_data import KINDS, SpanField, pattern_spans, training_runs


def texts(parts, count, longest, seed=1):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, longest))) for _ in range(count)]


def test_secrets_equal_regular_expressions():
    rules = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    parts = ["password", "Passwd", "secret", "TOKEN", "api_key", "apikey", "AKIA", "'", '"', " ", ":", "=", "abc", "0123456789abcdef", "ABCDEFGHIJKLMNOP", "é", "x", "."]
    scan = Scanner(RULES)
    for text in [*texts(parts, 5000, 14), "", "f" * 100_000]:
        expected = [(m.start(), k, m.end()) for k, (_, p, n) in enumerate(rules) for m in re.finditer(p, text) if len(m[1]) >= n]
        assert scan.find(text) == [(rules[k][0], s, e) for s, k, e in sorted(expected)]


def test_rules_that_one_pass_cannot_settle_are_refused():
    with pytest.raises(ValueError):
        Scanner([Rule("odd", "a", "(?:bc)")])


def test_personal_data_equals_regular_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip, card = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), re.compile(r"[0-9]([\x20-]?[0-9])+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(number):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    parts = ["1", "23", "255", "300", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "x@y.z", "4371290084125426", "+1 (826) 555-4081", "é", "000"]
    for text in [*texts(parts, 5000, 12), "a" * 100_000, "1" * 100_000]:
        found = [(m.start(), 0, m.end()) for m in email.finditer(text)] if len(text) < 1000 else []
        if len(text) < 1000:
            found += [(m.start(), 1, m.end()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in card.finditer(text):
            number = re.sub("[^0-9]", "", m[0])
            found += [(m.start(), 2, m.end())] if 12 <= len(number) <= 19 and luhn(number) else []
        found += [(m.start(), 3, m.end()) for m in phone.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert pattern_spans(text) == [(KINDS[k], s, e) for s, k, e in sorted(found)]


def test_span_field_separates_numbers_that_run_together():
    rnd = random.Random(3)
    known = []
    for _ in range(150):
        known.append(f"x {'.'.join(str(rnd.randint(1, 255)) for _ in range(4))} y")
        known.append(f"x +1 ({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)} y {rnd.randint(10**8, 10**9)}")
    field = SpanField.fit([run for text in known for run in training_runs(text)])
    text = "call +1 (826) 555-4081 190.137.223.204 now"
    assert pattern_spans(text) == [("ip", 23, 38)]
    assert field.more_spans(text, pattern_spans(text)) == [("phone", 5, 22)]


def test_piece_coding_equals_the_library():
    from sheaf.llm.pieces import coder, default_model

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    code = coder(default_model())
    odd = [None, "", " ", "   ", " a", "a ", "▁", "▁▁ b▁c", "\n", "<s> </s>", "日本 語", "😀 x\r\n", "word " * 300_000]
    given = [*odd, *texts([" ", " ", "a", "b", "é", "▁", "\n", "\x00", "😀", "the"], 2000, 30)]
    ids = code.encode(pa.array(given, pa.string()))
    assert ids.to_pylist() == [code.model.encode(t or "") for t in given]
    assert code.decode(ids).to_pylist() == [code.model.decode(i) for i in ids.to_pylist()]


def test_chat_escapes_are_reversible():
    parts = ["<", "s", ">", "\\", "/", "[INST", "]", "[/INST]", "</s>", "<<SYS>>", "<</SYS>>", "\n", "[TURN]", "[/TURN]", "é"]
    for text in texts(parts, 5000, 9):
        assert unescape(escape(text)) == text
        turns = [("user", text), ("assistant", text[::-1]), (text[:5], text), ("system", "")]
        assert [t[:2] for t in read_turns("".join(format_turn(*t)[0] for t in turns))] == turns
