"""Secret scans that link the parts of a credential.

Three kinds of finding stand alone: an assignment to a secret's name, an access
key id, a long hexadecimal string.  Weaker candidates (account names, opaque
tokens, endpoints) are common in clean text, so they are reported only where
the parts that complete a credential lie close by.  The search for company is
an interval join: all parts of a text are sorted by position, and each weak
candidate looks for complementary parts that overlap its own interval, widened
by the scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame

from procurelens.llm.common import map_texts

#: Kinds in their order at the same position; the first three stand alone.
KINDS = ("assign", "access", "hex", "account", "opaque", "endpoint")
ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Names in lower case of which a text needs one before ``ASSIGN`` can match.
ASSIGN_NAMES = ("passw", "secret", "token", "api")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ACCOUNT = re.compile(r"""(?ai)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._+-]{3,})""")
ACCOUNT_NAMES = ("user", "login", "account", "client")
SCHEME_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789+.-")
SCHEME_START = re.compile(r"(?a)\b[a-z]")
ADDRESS = re.compile(r"""[^\s"'<>]+""")
#: What each kind is of a credential.
ROLE = {"assign": "secret", "access": "identity", "hex": "secret", "account": "identity", "opaque": "secret", "endpoint": "endpoint"}
#: The other parts that must lie in the scope of a weak candidate.
COMPLETED_BY = {"account": ("secret",), "opaque": ("identity", "endpoint"), "endpoint": ("identity", "secret")}

Span = tuple[int, int, str]


def endpoints(text: str) -> list[Span]:
    """Addresses with a scheme.  The search goes backwards from each ``://``, so its time is linear in the text."""
    found: list[Span] = []
    free, at = 0, text.find("://")
    while at >= 0:
        first = at
        while first > free and text[first - 1] in SCHEME_LETTERS:
            first -= 1
        start, rest = SCHEME_START.search(text, first, at), ADDRESS.match(text, at + 3)
        free = at + 3
        if start and rest:
            found.append((start.start(), rest.end(), "endpoint"))
            free = rest.end()
        at = text.find("://", free)
    return found


def candidates(text: str) -> tuple[list[Span], list[Span]]:
    """(findings that stand alone, weak candidates) of one text."""
    sure: list[Span] = []
    weak: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        sure += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    # Access key ids and hexadecimal strings lie inside runs of token characters.
    for run in LONG_RUN.finditer(text):
        a, b = run.span()
        inside = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text, a, b) if m.end() - m.start() >= 20]
        inside += [(m.start(), m.end(), "hex") for m in HEX.finditer(text, a, b)]
        sure += inside
        token = run.group()
        if not inside and re.search("[0-9]", token) and re.search("[a-z]", token) and re.search("[A-Z]", token):
            weak.append((a, b, "opaque"))
    if any(name in lower for name in ACCOUNT_NAMES):
        weak += [(m.start(), m.end(), "account") for m in ACCOUNT.finditer(text)]
    weak += endpoints(text)
    return sure, weak


def link(sure: list[Span], weak: list[Span], scope: int) -> list[Span]:
    """The weak candidates that have every complementary part within ``scope`` characters."""
    if not weak or len(sure) + len(weak) < 2:
        return []
    parts: dict[str, list[Span]] = {}
    for span in sorted(sure + weak):
        parts.setdefault(ROLE[span[2]], []).append(span)
    starts = {role: [s[0] for s in spans] for role, spans in parts.items()}
    longest = {role: max(b - a for a, b, _ in spans) for role, spans in parts.items()}

    def near(span: Span, role: str) -> bool:
        if role not in parts:
            return False
        a, b = span[0] - scope, span[1] + scope
        first, last = bisect_left(starts[role], a - longest[role]), bisect_right(starts[role], b)
        return any(part[1] >= a for part in parts[role][first:last])

    return [span for span in weak if all(near(span, role) for role in COMPLETED_BY[span[2]])]


def scan(text: str | None, scope: int) -> list[Span]:
    """All findings of one text by position, then kind."""
    sure, weak = candidates(text or "")
    return sorted(sure + link(sure, weak, scope), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_credentials(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``doc_id`` and ``spans``: what each whole text discloses.

    ``spans`` is an array of (start, end, kind) in code points, ends excluded,
    sorted by start and then by the order of ``KINDS``; kinds may overlap.  NULL
    and empty texts have none.  One row per row of ``docs``, whose other columns
    are not read.
    """

    def compute(texts: list[str | None]) -> dict[str, list]:
        return {"spans": [[{"start": a, "end": b, "kind": kind} for a, b, kind in scan(t, scope)] for t in texts]}

    return map_texts(docs, compute, "spans array<struct<start: bigint, `end`: bigint, kind: string>>")
