"""Find credentials in texts: known forms, and strings that look random."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus

# Known forms, with the group and the least length that make a match count.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = (*FORMS, "entropy")

# Strings to measure have a digit, or a small letter between capitals as names in mixed case seldom
# do. They end at "=" unless it is padding, so a value is measured without the name before it.
CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|[A-Za-z0-9+/_-]*[A-Z][a-z][A-Z])"
    r"(?:[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?|(?:[A-Za-z0-9+/_-]{19}=|[A-Za-z0-9+/_-]{18}==)(?![A-Za-z0-9+/_=-]))"
)
# Character classes, narrowest first, with the bits a character from which a window counts as
# random; ordinary words and numbers stay below.
CLASSES = (
    (re.compile(r"[0-9]+"), None),
    (re.compile(r"[0-9a-fA-F-]+"), 3.1),
    (re.compile(r"[A-Za-z0-9]+"), 3.8),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
# Parts of a string that are measured by a class of their own where the whole is not random enough.
PARTS = (
    (re.compile(r"(?<![0-9a-fA-F])(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{20,}"), 3.1),
    (re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{20,}"), 3.8),
)
# Random-looking but public or without meaning: UUIDs, runs of the alphabet, samples, web paths.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r".*(0123456789|abcdefghij|example|sample|placeholder).*", re.I),
    re.compile(r"[a-z0-9]*(/[a-z0-9_-]*){2,}"),
)


def highest_entropy(text: str, window: int) -> float:
    """The most bits per character in any window, by counts that change by one step at a time."""
    worth = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    counts: dict[str, int] = {}
    total, least = 0.0, float("inf")
    for i, new in enumerate(text):
        n = counts[new] = counts.get(new, 0) + 1
        total += worth[n] - worth[n - 1]
        if i >= window:
            old = text[i - window]
            n = counts[old] = counts[old] - 1
            total -= worth[n + 1] - worth[n]
        if i >= window - 1:
            least = min(least, total)
    return log2(window) - least / window


def secret_spans(text: str, allowed: frozenset[str], window: int = 20) -> list[tuple[int, int, int]]:
    """Start, kind (as in KINDS) and end of all finds, in that order."""
    found = [
        (m.start(), kind, m.end())
        for kind, (form, group, least) in enumerate(FORMS.values())
        for m in form.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    # Of the finds that start before a place, the one that reaches furthest tells whether any covers it.
    starts = sorted(start for start, _, _ in found)
    reach = list(accumulate((end for _, _, end in sorted(found)), max))
    for m in CANDIDATE.finditer(text):
        own = m.group()
        bound = next(bits for form, bits in CLASSES if form.fullmatch(own))
        if bound is None or own in allowed or any(a.fullmatch(own) for a in ALLOWED):
            continue
        before = bisect_left(starts, m.end())
        if before and reach[before - 1] > m.start():
            continue
        if highest_entropy(own, window) >= bound:
            found.append((m.start(), len(FORMS), m.end()))
            continue
        parts = [(p.start(), p.end()) for form, bits in PARTS for p in form.finditer(own) if highest_entropy(p.group(), window) >= bits]
        end = 0
        for a, b in sorted(parts, key=lambda p: (p[0], -p[1])):
            if a >= end:
                found.append((m.start() + a, len(FORMS), m.start() + b))
                end = b
    return sorted(found)


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: Iterable[str] = ()) -> DataFrame:
    """The input without its text, with ``secrets``: an array of (kind, start, end) in code points.

    Kinds: ``assign`` (a value given to a name such as password), ``access`` (access key ids),
    ``hex`` (32 or more digits), ``entropy`` (random-looking strings outside these). Strings in
    ``allowed`` are no entropy finds. Null and empty texts have none. An input column named
    ``secrets`` is replaced.
    """
    rest, known = [c for c in docs.columns if c not in (text_col, "secrets")], frozenset(allowed)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t.as_py() or "", known)]
                for t in batch.column(text_col)
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(spans, kind)], names=[*rest, "secrets"])

    empty = F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint>>)").alias("secrets")
    return docs.select(*map(column, rest), column(text_col)).mapInArrow(scan, docs.select(*map(column, rest), empty).schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts by form."""
    found = find_secrets(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s.kind != "entropy")
    return found.select("doc_id", *map(count, FORMS), F.sha2(_joined(known).cast("binary"), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
