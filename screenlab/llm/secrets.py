"""Secrets in texts, with multipart credentials linked inside their scope.

Some secrets give themselves away by their form: an assignment to a name such as
``password``, an access key id, a long hexadecimal run.  Others are only telling
together: a user name, a random-looking value and a service address are harmless
apart and a credential side by side.  Such weak candidates are reported only when
the complementary parts co-occur in one scope, a block of lines without a blank
line between them.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, IDENTIFIER, VALUE, ENDPOINT = KINDS = ("assign", "access", "hex", "identifier", "value", "endpoint")
BASE_KINDS = (ASSIGN, ACCESS, HEX)

#: Pattern and group whose length counts, with the least length of a real finding.
_BASE = {
    ASSIGN: (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ACCESS: (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    HEX: (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: The same findings and perhaps more; skips texts without any.
_MAYBE = {
    ASSIGN: r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    ACCESS: r"AKIA[A-Z0-9]{16}",
    HEX: r"[0-9a-f]{24}",
    IDENTIFIER: r"(?i)(user(_?name)?|login|account|client_?id|access_?key(_?id)?)[\"']?\x20*[:=]",
    VALUE: r"[A-Za-z0-9+/_=-]{24}",
}
_IDENTIFIER = re.compile(r"""(?:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", re.I | re.A)
_VALUE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
_ADDRESS = re.compile(r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""")
_ENDPOINT = re.compile(r"[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]+(?::[0-9]+)?")
_BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")

#: Bits per character from which a value looks random rather than written.
MIN_ENTROPY = 3.5

Span = tuple[int, int, str]
SPANS = "array<struct<start:bigint,stop:bigint,kind:string>>"


def _random_looking(value: str) -> bool:
    """Digits, both letter cases and a high entropy: a generated key, not a long word."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= MIN_ENTROPY


def _outside(spans: list[Span], taken: list[tuple[int, int]]) -> list[Span]:
    """The spans that touch none of the taken intervals, which may overlap each other."""
    starts, stops = [], []
    for start, stop in sorted(taken):
        if stops and start <= stops[-1]:
            stops[-1] = max(stops[-1], stop)
        else:
            starts.append(start)
            stops.append(stop)
    # Of the joined intervals that begin before a span's end, the last reaches furthest.
    return [x for x in spans if not (i := bisect_left(starts, x[1])) or stops[i - 1] <= x[0]]


def base_spans(text: str, kinds: tuple[str, ...] = BASE_KINDS) -> list[Span]:
    """Secrets known by their form alone: leftmost matches per kind, too short ones dropped."""
    found = []
    for kind in kinds:
        pattern, group, least = _BASE[kind]
        found += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def linked_spans(text: str, known: list[Span]) -> list[Span]:
    """Weak parts that complete a credential within their scope.

    Parts and scopes are intervals of the text, both in order, so one sweep joins
    them.  An identifier needs a secret beside it, a random-looking value needs an
    identifier, and an endpoint needs both.  An access key id counts as an
    identifier and an assignment or hexadecimal run as a secret.  The path of an address is
    no random-looking value.
    """
    weak = [(*m.span(), VALUE) for m in _VALUE.finditer(text) if _random_looking(m.group())]
    weak = _outside(weak, [m.span() for m in _ADDRESS.finditer(text)]) if weak else weak
    weak += [(*m.span(1), IDENTIFIER) for m in _IDENTIFIER.finditer(text)]
    weak = _outside(weak, [x[:2] for x in known])
    weak += [(*m.span(), ENDPOINT) for m in _ENDPOINT.finditer(text)]
    parts = sorted([*known, *weak])
    ends = [m.start() for m in _BLANK_LINE.finditer(text)] + [len(text)]
    found, i = [], 0
    for end in ends:
        scope = []
        while i < len(parts) and parts[i][0] <= end:
            scope.append(parts[i])
            i += 1
        kinds = {kind for *_, kind in scope}
        named, secret = kinds & {ACCESS, IDENTIFIER}, kinds & {ASSIGN, HEX, VALUE}
        if named and secret:
            found += [x for x in scope if x[2] in (IDENTIFIER, VALUE, ENDPOINT)]
    return found


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(set(spans), key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """Add the column `name`: the secrets of each text, in order.

    Each is (start, stop, kind) in code points, the end exclusive; kinds are those of
    `KINDS`.  A null or empty text has none.  All rows and columns stay; a column
    already called `name` is replaced.  Texts are searched where they lie, without a
    shuffle, so repeated rows and texts of any length need no care.
    """

    @F.pandas_udf(SPANS)
    def search(texts):
        column = pa.array(texts, type=pa.string(), from_pandas=True)
        hits = {kind: pc.match_substring_regex(column, pattern).fill_null(False).to_numpy(zero_copy_only=False) for kind, pattern in _MAYBE.items()}
        found = []
        for i, value in enumerate(texts):
            here = tuple(kind for kind in BASE_KINDS if hits[kind][i])
            if not here and not (hits[IDENTIFIER][i] and hits[VALUE][i]):
                found.append([])
                continue
            known = base_spans(value, here)
            spans = _in_order(known + linked_spans(value, known))
            found.append([{"start": a, "stop": b, "kind": kind} for a, b, kind in spans])
        return pd.Series(found)

    return docs.withColumn(name, search(F.col(text)))


def written(spans, kinds: tuple[str, ...] = KINDS):
    """The spans of the given kinds as text: ``kind:start:end``, comma-joined in order."""
    kept = F.filter(spans, lambda x: x["kind"].isin(*kinds))
    return F.array_join(F.transform(kept, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each base kind, their digest, and all spans."""
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written(F.col("secrets"), BASE_KINDS).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
