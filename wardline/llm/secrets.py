"""Secret scans: find credentials in texts, source code and configuration.

Besides three plain patterns, texts are read token by token for assignments in source code and
configuration: ``name = "..."``, ``map["name"] = "..." + "..."``, ``name: type = "..."``, ``name: value`` with
its indented blocks, and ``<name>...</name>``. A name assigned to another name takes that name's literals,
wherever they stand, and a literal counts as a secret when a name that it reaches is a sensitive one.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text_batches import measured, per_text, read_documents

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HINTS = ("passw", "secret", "token", "apikey", "api_key")

#: Parts of names that hold credentials, and how much each says.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3,
             "token": 2, "apikey": 3, "auth": 1, "private": 1, "access": 1, "api": 1, "signing": 1, "encryption": 1,
             "key": 1}
#: Score of name and literal together from which a literal is a secret.
ENOUGH = 4

_QUOTED = r"""(?<!\w)[rbfuRBFU]{0,2}(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*')"""
_TOKEN = re.compile(rf"""
    (?P<element> <(?P<tag>[A-Za-z_][\w.:-]{{0,127}})(?:\s[^<>]*)?>[^<>]+</(?P=tag)\s*> )
    | (?P<quoted> {_QUOTED} )
    | (?P<name> [A-Za-z_$][\w$.-]* )
    | (?P<assign> := | => | (?<![=!<>]) = (?!=) | : (?![:/]) )
    | (?P<closing> \] )
    | (?P<other> [0-9][\w$.-]* | \n | [^\s] )
    """, re.VERBOSE)
_TYPE = re.compile(r"[ \t]*[A-Za-z_][\w.<>\[\]|?]*[ \t]+=(?!=)(?=[ \t]*\S)")
_VALUE = re.compile(rf"""[ \t]*(?:(?P<quoted>{_QUOTED})|(?P<bare>[^\s"',;(){{}}\[\]]+))""")
_PLUS = re.compile(r"\s*\+\s*(?=[\w\"'$])")
_BLOCK = re.compile(r"[ \t]*[|>][+-]?[ \t]*\n([ \t]+)\S.*(?:\n\1.*)*")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_IDENTIFIER = re.compile(r"[A-Za-z_$][\w$.]*")
_PLACEHOLDER = re.compile(r"(?i)(.)\1*|\$\{.*|<.*>|%\(.*|your.*|example.*|changeme|placeholder|none|null|true|false|undefined")

SCHEMA = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def name_score(name: str) -> int:
    parts = {p.lower() for p in _PARTS.findall(name)}
    return sum(v for k, v in SENSITIVE.items() if k in parts)


def literal_score(value: str) -> int:
    """0 for words and placeholders, up to 3 for long strings of mixed characters."""
    if len(value) < 8 or " " in value or _PLACEHOLDER.fullmatch(value):
        return 0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    classes = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return (classes >= 2) + (bits >= 3) + (len(value) >= 20 and "0" <= min(value) <= "9")


def _inside(text: str, start: int, end: int) -> tuple[int, int]:
    """The span of a quoted literal without its quotes and prefix."""
    while text[start] not in "\"'":
        start += 1
    return start + 1, end - 1


def _value(text: str, at: int, end: int) -> tuple[list[tuple[int, int, bool]], int]:
    """Spans of the literals that ``+`` joins at ``at``, each with whether it may be a name, and where they end."""
    pieces = []
    while m := _VALUE.match(text, at, end):
        if m["quoted"] is None:
            pieces.append((*m.span("bare"), _IDENTIFIER.fullmatch(m["bare"]) is not None))
        else:
            pieces.append((*_inside(text, *m.span("quoted")), False))
        at = m.end()
        if not (plus := _PLUS.match(text, at, end)):
            break
        at = plus.end()
    return pieces, at


def assignments(text: str) -> list[tuple[str, list[tuple[int, int, bool]]]]:
    """Assigned names in text order, each with its value's spans and whether these may be names themselves."""
    found, parts = [], [(0, len(text))]
    while parts:
        at, end = parts.pop()
        target, quoted = None, None  # the name that an operator would assign to, and its span if it is quoted
        while m := _TOKEN.search(text, at, end):
            at, kind = m.end(), m.lastgroup
            if kind == "assign" and target:
                if m[0] == ":" and (block := _BLOCK.match(text, at, end)):
                    lines = re.finditer(r"\S(?:.*\S)?", block[0][block.start(1) - block.start():])
                    pieces = [(block.start(1) + x.start(), block.start(1) + x.end(), False) for x in lines]
                    at = block.end()
                else:
                    if m[0] == ":" and (kept := _TYPE.match(text, at, end)):
                        at = kept.end()
                    pieces, at = _value(text, at, end)
                if pieces:
                    found.append((target, pieces))
                target, quoted = None, None
                continue
            if kind == "closing" and target:
                continue
            if quoted:  # a quoted text that nothing is assigned to may hold assignments itself
                parts.append(quoted)
            target, quoted = None, None
            if kind == "name":
                target = m[0]
            elif kind == "quoted":
                quoted = _inside(text, *m.span())
                target = text[slice(*quoted)]
            elif kind == "element":
                start, stop = m.start() + m[0].index(">") + 1, m.start() + m[0].rindex("<")
                inner = text[start:stop]
                if inner.strip():
                    found.append((m["tag"], [(start + len(inner) - len(inner.lstrip()), start + len(inner.rstrip()), False)]))
        if quoted:
            parts.append(quoted)
    return sorted(found, key=lambda f: f[1][0])


def literal_spans(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name by assignments, in text order."""
    pairs = assignments(text)
    places: dict[str, list[int]] = {}
    for i, (name, _) in enumerate(pairs):
        places.setdefault(name, []).append(i)

    def source(name: str, i: int) -> int:
        """The assignment that gives ``name`` its value at assignment ``i``: the last one before, or else the first."""
        known = places[name]
        return known[max(0, bisect_left(known, i) - 1)]

    found, reached = set(), set()
    scores = [name_score(name) for name, _ in pairs]
    for first in sorted((i for i, s in enumerate(scores) if s), key=lambda i: -scores[i]):
        score, todo = scores[first], [first]
        while todo:
            i = todo.pop()
            if i in reached:  # from a name at least as sensitive
                continue
            reached.add(i)
            own = []
            for a, b, may_be_name in pairs[i][1]:
                if may_be_name and text[a:b] in places:
                    todo.append(source(text[a:b], i))
                else:
                    own.append((a, b))
            worth = literal_score("".join(text[a:b] for a, b in own))
            if worth and score + worth >= ENOUGH:
                found.update(s for s in own if s[0] < s[1])
    return sorted(found)


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then kind; ends are exclusive."""
    lowered = text.lower()
    spans = []
    if any(h in lowered for h in _HINTS):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if any(part in lowered for part in SENSITIVE):
        known = sorted(spans)
        spans += [(a, b, "literal") for a, b in literal_spans(text) if not any(s <= a and b <= e for s, e, _ in known)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def _prepare() -> Callable[[bytes], tuple]:
    def measure(raw: bytes) -> tuple:
        spans = secret_spans(raw.decode("utf-8", "replace"))
        plain = [s for s in spans if s[2] != "literal"]
        kinds = Counter(s[2] for s in plain)
        digest = hashlib.sha256(_listed(plain).encode()).hexdigest()
        return kinds["assign"], kinds["access"], kinds["hex"], digest, _listed(spans)
    return measure


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, counts by plain pattern, their digest, and all spans as ``kind:start:end``.

    Positions count code points of the whole text. A null or empty text has no spans; rows are
    scanned alone, so repeated rows give repeated results; other columns are ignored.
    """
    return measured(docs, key, text, per_text(_prepare, SCHEMA))


def _prepare_masking(mask: str) -> Callable[[], Callable[[bytes], tuple]]:
    def masked(raw: bytes) -> tuple:
        text = raw.decode("utf-8", "replace")
        spans = secret_spans(text)
        if not spans:
            return False, ""
        parts, at = [], 0
        for a, b, _ in spans:
            if b > at:
                if a >= at:
                    parts += [text[at:a], mask]
                at = b
        return True, "".join([*parts, text[at:]])
    return lambda: masked


def without_secrets(text: Column, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask`` (overlapping ones by a single mask); null stays null."""
    result = per_text(_prepare_masking(mask), "found boolean, masked string")(text)
    return F.transform(F.array(result), lambda r: F.when(r["found"], r["masked"]).otherwise(text))[0]


def find_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_documents(spark, root))
