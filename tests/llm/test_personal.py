"""Personal data: findings by form against plain patterns, and what only the surroundings tell. All values are made up."""

from __future__ import annotations

import random
import re
import time

from ledgerline.llm.personal import FORMS, KINDS, find_personal_data, passes_luhn, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = ["a", "b", ".", "@", "-", "+", " ", "1", "2", "9", "(", ")", "_", "é", "25", "4111111111111111", "1.2.3.4", "\n", "x@y.cz", "%"]


def plain_spans(text):
    """Every match of the patterns, leftmost first, that passes its check."""
    found = []
    for kind, name in enumerate(FORMS):
        for m in re.finditer(PATTERNS[name], text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {"email": True, "ip": name == "ip" and max(map(int, m[0].split("."))) <= 255, "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}
            if right[name]:
                found.append((*m.span(), kind))
    return found


def test_forms_equal_the_patterns():
    rng = random.Random(1)
    for _ in range(30_000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(1, 25)))
        assert [s for s in personal_spans(text) if s[2] < len(FORMS)] == plain_spans(text), text


def test_surroundings():
    found = lambda text: [(KINDS[k], text[a:b]) for a, b, k in personal_spans(text)]
    assert found("+1 (555) 010-0199 10.1.2.3") == [("ip", "10.1.2.3"), ("joined_phone", "+1 (555) 010-0199")]
    assert found("see https://ann:pw@host/x and https://host/x") == [("login", "https://ann:pw@host")]
    assert found("IBAN: GB82 WEST 1234 5698 7654 32 or IBAN: GB83 WEST 1234 5698 7654 32") == [("account", "GB82 WEST 1234 5698 7654 32")]
    assert found("Account no. 123-456789, accountable for 123456789") == [("account", "123-456789")]


def test_long_runs_take_linear_time():
    began = time.time()
    for text in ("a" * 500_000 + "@", "@" * 300_000, "1." * 300_000, "9" * 500_000, "+1" * 200_000):
        assert personal_spans(text) == plain_spans("") or "1." in text
    assert time.time() - began < 30


def test_every_row_comes_out(docs, spark):
    assert find_personal_data(docs).count() == docs.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "a@b.cz")], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.found)) for r in find_personal_data(odd).collect()) == [(1, 0), (2, 0), (2, 1)]
    assert find_personal_data(odd.limit(0)).count() == 0
