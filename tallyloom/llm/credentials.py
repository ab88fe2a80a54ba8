"""Secret scans: certain patterns, and weak candidates confirmed by the parts beside them.

A long random string alone may be anything.  An access identifier, a secret and
an endpoint that stand together are a credential in several parts.  So weak
candidates of each kind are joined by position.  A possible secret is reported
only if an identifier or an endpoint lies within the same scope, and these only
if a secret does.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds that are always reported, in the order in which equal starts are listed.
CERTAIN = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
SHORTEST = {"assign": 6, "access": 20, "hex": 24}
#: Where a word of a name starts: after anything but a letter, or at a capital before a small letter.
_WORD_START = r"(?-i:(?<![A-Za-z])|(?=[A-Z][a-z]))"
_IDENTIFIER = rf"(?:access[\x20_.-]?key[\x20_.-]?id|{_WORD_START}(?:client|account|user|login|access|key)[_-]?(?:id|name))"
#: Weak candidates, by the part of a credential that they may be.
WEAK = {
    "identifier": re.compile(_IDENTIFIER + r"""["']?\x20*[:=]\x20*["']?[\w.@-]{4,}""", re.I | re.A),
    "random": re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]{32,}"),
    "endpoint": re.compile(r"(?:https?|s3|jdbc:\w+|amqp|redis|mongodb)://[\w.-]+", re.A),
}
PART = {"assign": "secret", "access": "identifier", "hex": "secret", "random": "secret", "identifier": "identifier", "endpoint": "endpoint"}
ORDER = {kind: place for place, kind in enumerate(PART)}
#: Characters between two parts of one credential at most; a blank line ends the scope too.
SCOPE = 300
#: Every assign match holds one of these in lower case.
_KEYWORDS = ("passw", "secret", "token", "api")

Span = tuple[int, int, str]


def certain_spans(text: str) -> list[Span]:
    """Matches of the certain kinds, leftmost first and without overlap within a kind; short ones are dropped."""
    found, lower = [], text.lower()
    for kind, pattern in CERTAIN.items():
        if kind != "assign" or any(word in lower for word in _KEYWORDS):
            found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[1]) >= SHORTEST[kind]]
    return found


def linked_spans(text: str, certain: list[Span]) -> list[Span]:
    """Weak candidates with a part of another kind in their scope; one of the two has to be a secret."""
    weak = [(*m.span(), kind) for kind, pattern in WEAK.items() for m in pattern.finditer(text)]
    # A candidate inside a certain match is that match.
    ends = sorted((end, start) for start, end, _ in certain)
    weak = [s for s in weak if (at := bisect_left(ends, (s[0] + 1,))) == len(ends) or ends[at][1] >= s[1]]
    parts: dict[str, list[tuple[int, int]]] = {}
    for start, end, kind in sorted(weak + certain):
        parts.setdefault(PART[kind], []).append((start, end))

    def together(span: Span, other: list[tuple[int, int]]) -> bool:
        """Whether the nearest part on either side is in the scope; farther ones can't be if that one isn't."""
        at = bisect_left(other, span[:2])
        near = [(end, span[0]) for _, end in other[max(0, at - 1) : at]] + [(span[1], start) for start, _ in other[at : at + 1]]
        return any(after - before <= SCOPE and "\n\n" not in text[before:after] for before, after in near)

    return [s for s in weak if any(together(s, other) for part, other in parts.items() if part != PART[s[2]] and "secret" in (part, PART[s[2]]))]


def find_credentials(text: Column) -> Column:
    """Spans (start, stop, kind, certain) of every whole text, in code points, by start and then kind."""
    fields = pa.struct({"start": pa.int64(), "stop": pa.int64(), "kind": pa.string(), "certain": pa.bool_()})

    def spans(text: str) -> list[dict]:
        found = certain_spans(text)
        found += linked_spans(text, found)
        return [{"start": a, "stop": b, "kind": k, "certain": k in CERTAIN} for a, b, k in sorted(found, key=lambda s: (s[0], ORDER[s[2]]))]

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([spans(t.as_py() or "") for t in batch], pa.list_(fields))

    return F.arrow_udf(of_batches, "array<struct<start:bigint,stop:bigint,kind:string,certain:boolean>>")(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def credential_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of matches of each certain kind, their digest, and all spans.

    Null and empty texts have none.  Repeated rows get equal results; other
    columns are ignored; an empty table gives no rows.
    """
    found = docs.select("doc_id", find_credentials(F.col("text")).alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("found", lambda s: s["certain"])
    return found.select("doc_id", *map(number, CERTAIN), F.sha2(_joined(certain), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
