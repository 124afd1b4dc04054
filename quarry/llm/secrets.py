"""Secrets in texts: fixed patterns, and literals assigned to sensitive names.

Three patterns find what looks like a secret by itself.  Beyond them, each text
is read as source code or configuration: a small lexer skips comments and cuts
assignments into names and literals.  It knows quoted keys, subscripts, type
annotations, tags, escapes, long strings and strings joined by ``+``.  A name
assigned to another name passes its literal on, also if it is defined later, and
a literal is scored by every name it reaches.  So ``K = "hunter-42x"`` and
``db_password = K`` mark the literal although no sensitive word stands near it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: One string literal: long, plain with escapes, or in quotes that are escaped themselves.
STRING = r"""(?:[rbfu]{0,2}(?:\"{3}[\s\S]*?\"{3}|\'{3}[\s\S]*?\'{3}|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')|\\"[^"\\\n]*+\\"|\\'[^'\\\n]*+\\')"""
#: What the lexer tells apart.  ``name = value`` is of shell, properties and program code, ``name: value`` of YAML and JSON.
LEXER = re.compile(
    r"""(?:^|(?<=\s))(?:(?:\#|//)[^\n]*|(?P<comment>/\*))"""
    r"""|<(?P<tag>[A-Za-z_][\w.\-]*)>(?P<inner>[^<>\n]*+)</(?P=tag)>"""
    r"""|(?<![\w.\-])(?P<quote>\\?["']|)(?P<name>[A-Za-z_][\w.\-]*+)(?P=quote)(?P<keys>(?:\[["']?[\w.\-]*+["']?\])*+)"""
    r"""(?:[\x20\t]*+:[\x20\t]*+[A-Za-z_][\w.\[\]|,\x20]{0,60}?(?=[\x20\t]*+=(?!=)))?[\x20\t]*+(?:=>|:=|=(?!=)|:(?!:|//))[\x20\t]*+"""
    rf"""(?:(?P<strings>{STRING}(?:[\x20\t]*+(?:\+\s*+)?+{STRING})*+)|(?P<bare>[^\s,;"'(){{}}\[\]<>]++)(?![(\[]))""", re.A | re.M | re.I)
PARTS = re.compile(STRING, re.I)
ESCAPE = re.compile(r"\\(.)")

#: Weight of the words of a name.  From 1, an ordinary literal under it is taken for a secret; below, only a strong one.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "secrets": 1.0, "token": 1.0, "apikey": 1.0, "credential": 1.0,
    "credentials": 1.0, "pass": 0.8, "auth": 0.6, "private": 0.6, "access": 0.5, "api": 0.5, "encryption": 0.5, "signing": 0.5, "key": 0.5}
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Words run together, as in ``dbpass`` or ``accesskey``; what else such a name may hold.
JOINED = re.compile("|".join(sorted(SENSITIVE, key=len, reverse=True)))
OWNERS = frozenset("my db sql mysql pg redis user admin root app client server aws smtp mail ftp ssh login account master bot id value".split())
#: Words that are sensitive at the end of any longer one, and their weight.
ENDINGS = tuple(word for word, weight in SENSITIVE.items() if weight >= 1)
#: Values that only refer to others, such as ``${NAME}``, ``$NAME`` or ``{{name}}``, and stand-ins for a value.
PLACEHOLDER = re.compile(
    r"(?:(?:\$\{[^{}]*\}|\$\([^()]*\)|\$[A-Za-z_]\w*|\{\{[^{}]*\}\}|\{[^{}]*\}|%\(\w+\)[sd])[:/@.\-]*)+"
    r"|x+|\*+|\.+|null|none|true|false|undefined|change_?me|example|your.*|todo|test", re.I | re.A)

SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,name:string,score:double>>"
Span = tuple[str, int, int, str | None, float]


@lru_cache(maxsize=100_000)
def word_weight(word: str) -> float:
    """Weight of a lower-case word, which may be several run together."""
    if word in SENSITIVE:
        return SENSITIVE[word]
    if OWNERS.issuperset(JOINED.sub(" ", word).split()):
        return sum(SENSITIVE[part] for part in JOINED.findall(word))
    return 1.0 if word.endswith(ENDINGS) else 0.0


def name_weight(name: str) -> float:
    """How strongly a name says that its value is secret."""
    return sum(word_weight(word.lower()) for word in NAME_WORDS.findall(name))


def literal_strength(value: str, quoted: bool) -> float:
    """How much a literal looks like a secret value: 0 for prose, numbers and placeholders, above 1 for the most varied."""
    if len(value) < 6 or any(c.isspace() for c in value) or PLACEHOLDER.fullmatch(value):
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in (r"[a-z]", r"[A-Z]", r"[0-9]", r"[^A-Za-z0-9]"))
    return 0.25 * kinds + 0.02 * len(set(value)) + 0.25 * quoted if kinds > 1 or quoted else 0.0


Literal = tuple[int, int, str, bool]  # start, end, value, and whether it is quoted


def _strings(text: str, start: int, end: int) -> Literal:
    """The value of one string or several joined ones; the span leaves out the outer quotes."""
    bounds = []
    for m in PARTS.finditer(text, start, end):
        open_at = next(k for k in range(m.start(), m.end()) if text[k] in "\"'")
        escaped = text[m.start()] == "\\"
        size = 3 if text[open_at:open_at + 3] in ('"""', "'''") and m.end() - open_at >= 6 else 1
        bounds.append((open_at + size, m.end() - size - escaped))
    value = "".join(ESCAPE.sub(r"\1", text[low:high]) for low, high in bounds)
    return bounds[0][0], bounds[-1][1], value, True


def assignments(text: str) -> Iterator[tuple[str, Literal]]:
    """Names and the literals assigned to them, in order; comments are no code."""
    last_end, at = text.rfind("*/"), 0
    while m := LEXER.search(text, at):
        at = m.end()
        if m["comment"]:
            at = text.find("*/", at) + 2 if at <= last_end else at
        elif m["tag"]:
            yield m["tag"], (*m.span("inner"), m["inner"], False)
        elif m["strings"]:
            yield m["name"] + m["keys"], _strings(text, *m.span("strings"))
        elif m["bare"]:
            yield m["name"] + m["keys"], (*m.span("bare"), m["bare"], False)


def assigned_literals(text: str) -> Iterator[Span]:
    """Literals of a text that are assigned, directly or through other names, to a sensitive name."""
    literals: dict[str, Literal] = {}  # what each name holds at this point of the text
    waiting: dict[str, list[str]] = {}  # names that were given a name without a value so far
    reached: list[tuple[str, Literal]] = []
    for name, literal in assignments(text):
        held = literal if literal[3] else literals.get(literal[2], literal)
        if not held[3] and held[2] != name and held[2] not in literals and held[2].isidentifier():
            waiting.setdefault(held[2], []).append(name)
        literals[name] = held
        todo = [name]
        while todo:
            one = todo.pop()
            reached.append((one, held))
            todo += waiting.pop(one, ())
    best: dict[tuple[int, int], tuple[float, str]] = {}
    for name, (start, end, value, quoted) in reached:
        weight = name_weight(name)
        if weight >= 0.5:
            strength = literal_strength(value, quoted)
            score = min(1.0, weight / 2 + min(1.0, strength) / 2)
            # The less a name says, the stronger its literal must be.
            if strength >= 0.5 + 2 * max(0.0, 1 - weight) and score > best.get((start, end), (0.0, ""))[0]:
                best[start, end] = (score, name)
    for (start, end), (score, name) in best.items():
        yield "literal", start, end, name, score


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text, ordered by start and then by kind; ends are exclusive."""
    if not text:
        return []
    spans: list[Span] = []
    if ":" in text or "=" in text:
        low = text.lower()
        if any(word in low for word in ASSIGN_WORDS):
            spans += [("assign", *m.span(), None, 1.0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span(), None, 1.0) for m in HEX.finditer(text)]
    if ":" in text or "=" in text or "</" in text:
        base = sorted(s[1:3] for s in spans)
        reach = list(accumulate((end for _, end in base), max))
        # A pattern may end within a literal; only one that holds all of it makes the literal's span needless.
        held = lambda start, end: (before := bisect_left(base, (start + 1,))) and reach[before - 1] >= end
        spans += [s for s in assigned_literals(text) if not held(s[1], s[2])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())]))
    fields = ("kind", "start", "end", "name", "score")
    for batch in batches:
        found = [[dict(zip(fields, s)) for s in find_secrets(text.as_py())] for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "spans"])


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets in every text, one row per input row.

    Returns ``doc_id`` and ``spans``: kind, start and end in code points, the
    sensitive name that a ``literal`` belongs to, and a score.  A null or empty
    text has no spans.  Repeated rows are scanned alike; other columns are
    ignored.  The work is one pass over the rows without a shuffle.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, spans {SPAN_TYPE}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secret_spans(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.filter("spans", lambda s: s.kind != "literal")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
