"""Secret scanner that links the parts of multipart credentials.

Strong findings stand alone: assignments to secret-like names, access key ids
and long hexadecimal runs.  Weak candidates (account names, endpoints, bare
high-variety keys) are common in harmless text.  They are reported only when
complementary parts lie within the same scope: a key with an identifier or an
endpoint, and an identifier or endpoint with a key.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Findings that need no second part: pattern, group that must be long enough, its least length.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}

#: Parts that count only together with a complementary one.
WEAK = {
    "identifier": re.compile(
        r"""(?<![A-Za-z0-9])(?:user(?:[_\x20]?(?:name|id))?|uid|login|client_?id|account(?:_?(?:id|name))?)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.A | re.I),
    "key": re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}", re.A),
    "endpoint": re.compile(r"\b(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s\"'<>]+", re.A | re.I),
}

KINDS = [*STRONG, *WEAK]

#: What each strong finding stands for when weak parts look for a partner.
ROLES = {"assign": "key", "access": "identifier", "hex": "key"}

#: Characters between two parts of one credential, at most.
SCOPE = 200

FINDINGS = StructType([
    *(StructField(f"n_{kind}", LongType()) for kind in STRONG),
    StructField("base_spans", StringType()),
    StructField("spans", StringType()),
])


def strong_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every strong finding, leftmost and non-overlapping per kind."""
    found = []
    for kind, (pattern, group, least) in STRONG.items():
        if kind == "access" and "AKIA" not in text:
            continue
        if kind == "hex":
            pattern = HEX_RUN
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


#: The same runs as the "hex" pattern keeps, without stopping at every short one.
HEX_RUN = re.compile(r"[0-9a-f]{24,}")


def near(start: int, end: int, partners: list[tuple[int, int]], apart: bool) -> bool:
    """Whether any of the sorted, non-overlapping (start, end) partners lies within the scope of a span.

    With ``apart``, partners that overlap the span don't count.
    """
    before = bisect_left(partners, (start, 0)) - 1
    after = bisect_left(partners, (end, 0)) if apart else before + 1
    if apart and before >= 0 and partners[before][1] > start:
        before -= 1
    return (after < len(partners) and partners[after][0] - end <= SCOPE) or (before >= 0 and start - partners[before][1] <= SCOPE)


def linked_spans(text: str, strong: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Weak candidates that have a complementary part within their scope.

    A key may stand inside its endpoint, but the value of an identifier is not a key to that same identifier.
    """
    parts = {kind: [(m.start(), m.end()) for m in pattern.finditer(text)] for kind, pattern in WEAK.items()}
    if not any(parts.values()):
        return []
    taken = sorted((start, end) for start, _, end in strong)
    weak = {kind: [x for x in spans if not any(a < x[1] and x[0] < b for a, b in taken)] for kind, spans in parts.items()}
    roles = {role: sorted(weak[role] + [(s, e) for s, kind, e in strong if ROLES[kind] == role]) for role in WEAK}
    partners = {"identifier": ["key"], "endpoint": ["key"], "key": ["identifier", "endpoint"]}
    return [(start, kind, end) for kind, spans in weak.items() for start, end in spans
            if any(near(start, end, roles[role], "endpoint" not in (kind, role)) for role in partners[kind])]


def joined(spans: list[tuple[int, str, int]]) -> str:
    order = sorted(spans, key=lambda x: (x[0], KINDS.index(x[1])))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in order)


@F.arrow_udf(FINDINGS)
def findings(texts: pa.Array) -> pa.Array:
    """Counts of strong findings, and the strong and all spans as ``kind:start:end`` in code points.

    A null text counts as empty.  Where spans start together they follow the
    order of ``KINDS``.
    """
    rows = []
    for value in texts:
        text = value.as_py() or ""
        strong = strong_spans(text)
        counts = [sum(kind == k for _, k, _ in strong) for kind in STRONG]
        rows.append((*counts, joined(strong), joined(strong + linked_spans(text, strong))))
    columns = list(zip(*rows)) or [()] * 5
    types = [pa.int64()] * 3 + [pa.string()] * 2
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], FINDINGS.names)


def scan(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc`` with its findings as ``found``; no shuffle."""
    return docs.select(F.struct("*").alias("doc"), findings("text").alias("found"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with a digest of the strong spans."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc.doc_id", "found.n_assign", "found.n_access", "found.n_hex",
                        F.sha2("found.base_spans", 256).alias("base_sha256"), "found.spans")
