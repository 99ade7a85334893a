"""Secret scanning; every credential below is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from screenlab.llm.secrets import _outside, find_secrets, secret_report

KEY = "AKIA" + "ABCDEFGH12345678"
VALUE = "aB3dE5gH7jK9mN1pQ2rS4tU6vW8xY0zA"


def spans(df):
    return {r.doc_id: r.spans for r in secret_report(df).collect()}


def brute_base(text):
    """Findings by the plain patterns, one at a time."""
    text = text or ""
    rules = [
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p, g, n) in enumerate(rules) for m in re.finditer(p, text) if len(m.group(g)) >= n]
    return ",".join(x for *_, x in sorted(found))


def test_base_findings_match_plain_patterns(documents):
    texts = [
        None, "", "nothing here", f"é password='hunter22' {KEY}", "token=token:abcdefgh", "API_KEY : abc", "apikey=" + "0a" * 20,
        "toKen=abcdefg KEY token=x secret=yyyyyyy", f"{KEY}{KEY} AKIA123", "ab" * 11 + " " + "ab" * 12, "x " * 50_000 + "passwd=abcdef1",
    ]
    rows = secret_report(documents(texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        expected = brute_base(text)
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), text
        assert row.n_assign + row.n_access + row.n_hex == len(expected.split(",")) * bool(expected)


def test_weak_parts_need_each_other(documents):
    both = f"user = alice.b\nvalue {VALUE}\nhttps://db.example.org:5432/x"
    found = spans(documents([both, f"value {VALUE}", "user = alice.b", "https://db.example.org", f"user = alice.b\n\nvalue {VALUE}"]))
    assert [x.split(":")[0] for x in found[0].split(",")] == ["identifier", "value", "endpoint"]
    assert all(found[i] == "" for i in (1, 2, 3, 4))


def test_access_key_vouches_for_a_value_beside_it(documents):
    found = spans(documents([f"{KEY} {VALUE}", f"{KEY}\n \n{VALUE}"]))
    assert found[0] == f"access:0:20,value:21:{21 + len(VALUE)}"
    assert found[1] == "access:0:20"


def test_other_columns_rows_and_empty_tables(spark, documents):
    docs = documents([(1, f"{KEY}"), (1, f"{KEY}")]).selectExpr("*", "'old' secrets", "1 start")
    out = find_secrets(docs)
    assert out.columns == docs.columns and out.count() == 2
    assert find_secrets(documents([]).limit(0)).count() == 0


def test_the_path_of_an_address_is_no_secret(documents):
    page = "https://example.org/Articles/2020/Some-Long-Title-Here"
    found = spans(documents([f"login: bob\n{page}", f"login: bob\n{page} {VALUE}"]))
    assert found[0] == "" and [x.split(":")[0] for x in found[1].split(",")] == ["identifier", "endpoint", "value"]


def test_touching_spans_are_told_apart_in_one_sweep():
    rng = random.Random(1)
    cut = lambda n: [(a, a + rng.randrange(1, 9)) for a in (rng.randrange(400) for _ in range(n))]
    taken, asked = cut(40), [(*x, "value") for x in cut(200)]
    assert _outside(asked, taken) == [x for x in asked if all(b <= x[0] or x[1] <= a for a, b in taken)]
