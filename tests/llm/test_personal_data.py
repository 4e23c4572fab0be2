"""Personal data found by column expressions, compared with plain regular expressions in Python."""

from __future__ import annotations

import random
import re

from larkspur.llm.personal_data import find_personal_data, mask

# Made up for the tests; none belongs to a person.
SAMPLES = ["a.b+c@mail.example.org", "x@y", "p@q.r_s@t.uv", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255",
           "10.0.0.256", "1.2.3.4.5.6.7.8", "000010.1.1.0001", "+49 (030) 1234-567", "+1 2", "+123456789012345678", "ü", "東京",
           "79927398713", "5500 0000 0000 0004", "@", ".", "+", "7", " - ", "call ", "\n", "12345678901234567890123"]


def luhn(number):
    total = 0
    for i, d in enumerate(reversed([int(x) for x in number])):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def plain(text):
    only = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(only(m)) <= 19 and luhn(only(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only(m)) <= 15)]
    out = [(m.start(), i, k, m.end()) for i, (k, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m.group())]
    return [(k, a, b) for a, _, k, b in sorted(out)]


def test_base_kinds_equal_plain_regular_expressions(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(SAMPLES) + rng.choice(["", " ", " x "]) for _ in range(rng.randrange(12))) for _ in range(400)]
    texts += [None, "", "9" * 30000, "a" * 30000 + "@", "1." * 5000, "a@b" + ".c" * 5000, *SAMPLES]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found if s.kind not in ("iban", "ssn")] for r in find_personal_data(df).collect()}
    assert sum(map(len, got.values())) > 300
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_checksums_and_context(spark):
    df = spark.createDataFrame([(1, "Transfer to DE89 3704 0044 0532 0130 00 today"), (2, "DE88 3704 0044 0532 0130 00"),
                                (3, "social security 123-45-6789"), (4, "part 123-45-6789"), (5, "pay by card 4111111111111111"),
                                (6, "4111111111111111"), (None, None)], "doc_id long, text string")
    found = find_personal_data(df)
    got = {r.doc_id: [(s.kind, s.start, s.end, s.score) for s in r.found if s.kind != "card" or r.doc_id > 4] for r in found.collect()}
    assert got == {1: [("iban", 12, 39, 1.0)], 2: [], 3: [("ssn", 16, 27, 0.6)], 4: [], 5: [("card", 12, 28, 0.9)],
                   6: [("card", 0, 16, 0.7)], None: []}
    masked = {r.doc_id: r.text for r in mask(found).collect()}
    assert masked[1].startswith("Transfer to <iban>") and masked[1].endswith("today") and masked[5] == "pay by card <card>" and masked[None] == ""
    assert find_personal_data(df.limit(0)).count() == 0


def test_account_numbers_of_all_countries(spark):
    # Published sample numbers; none is a real account.
    accounts = ["NO93 8601 1117 947", "NO9386011117947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "FR14 2004 1010 0505 0001 3M02 606",
                "AT61 1904 3002 3457 3201", "GB29 NWBK 6016 1331 9268 19", "BE68 5390 0754 7034", "DE89370400440532013000"]
    texts = [f"{before}{a}{after}" for a in accounts for before in ("", "Pay ") for after in ("", " 50 euros", " 1234 NOW", ".")]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: [r.text[s.start:s.end] for s in r.found if s.kind == "iban"] for r in found}
    assert got == {i: [accounts[i // 8]] for i in range(len(texts))}


def test_very_many_matches_in_one_text(spark):
    """Made-up addresses; positions are right across the parts in which they are added up."""
    mails = [f"u{i}@b.co" for i in range(30_000)]
    text = " + ".join(mails)
    found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().found
    assert [text[s.start:s.end] for s in found] == mails
