"""Finding secrets in text, source code and configuration files.

Two kinds of evidence give spans:

* patterns: an assignment to a well-known name, an access key id, a long run of
  hexadecimal digits;
* assignments: the text is read as pairs of a name and a value, in the forms of
  common languages and configuration files: assignments, calls, attributes and
  elements. A value that is itself a name given a value elsewhere in the text
  stands for that name's literal, and strings joined to one value are one literal.
  Literals are scored by how sensitive the names are that they reach and by how
  random they look.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")  # also the order of spans that start together

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# A match of ASSIGN has one of these; looking for them first is faster.
HINT = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# Words in names of variables and settings, and how much each says that the value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7,
    "secret": 1.0, "token": 0.9, "credential": 0.9, "credentials": 0.9, "apikey": 1.0,
    "key": 0.6, "auth": 0.6, "authorization": 0.8, "bearer": 0.8, "private": 0.4,
    "access": 0.3, "api": 0.3, "client": 0.2, "signing": 0.4, "encryption": 0.4,
}
# A name ends at two separators in a row, so that reading a line of dashes takes one pass.
NAME = r"[A-Za-z_$][\w$]*+(?:[.-][\w$]++)*+"
# Where a text gives a name a value: the value begins at the end of the match.
SITE = re.compile(
    rf"""
      # name="Password" value="...", name: PASSWORD and value: ... on the next line, <entry key="password">...<
      (?:^[\x20\t]*+(?:-[\x20\t]++)?+)?+(?<![\w$])(?i:key|name|id)["']?[\x20\t]*+[=:][\x20\t]*+["']?(?P<pair>{NAME})["']?
        (?:\s*+,?\s*+["']?(?i:value)["']?[\x20\t]*+[=:]|(?P<entry>>))
    | <(?P<element>{NAME})>
      # define("PASSWORD", "...")
    | \(\s*+["'](?P<argument>{NAME})["']\s*+,
      # password = "...", password: str = "...", settings['password'] = "...", "password": "...", password: ...
    | (?P<line>^[\x20\t]*+(?:(?:export|set|-)[\x20\t]++)?+)?+(?<![\w$])(?<![\w$][.-])(?P<name>{NAME})(?P<close>["'\]]{{0,2}}+)[\x20\t]*+
        (?::[\x20\t]*+\w++[\x20\t]*+(?==))?+(?:=>|[+?]?=(?![=~])|:=|:(?![:/=]))
    | [=:>(]  # a sign that gives nothing a value
    """,
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
SIGN = re.compile(r"[=:>(]")  # every site has one of these
STRING = r"""(?:"(?:[^"\\\n]|\\[\s\S])*+"|'(?:[^'\\\n]|\\[\s\S])*+'|`(?:[^`\\\n]|\\[\s\S])*+`)"""
JOINT = r"(?:\s*+(?:[+&\\]\s*+|\|\|\s*+)?+|\s++\.\s++)"
# Strings joined by a sign, or just one after the other, are one literal.
STRINGS = re.compile(rf"{STRING}(?:{JOINT}{STRING}(?!\s*+[:=]))*+")
JOINTS = re.compile(rf"""(?<!\\)(["'`]){JOINT}["'`]""")
BEFORE = re.compile(r"""[\x20\t]*+(?:(?:\(\s*+|\s*+|[A-Za-z]{1,2})(?=["'`])|(?i:bearer|basic)[\x20\t]++)?+""")
WORD = re.compile(r"""(?:[\w$/.-]|\+(?!["'`]))++(?:={1,2}+(?![=\w$"'`]))?+""", re.ASCII)
PLUS = re.compile(r"""[\x20\t]*+(?:\+|&|\|\|)\s*+(?=["'`\w$])""", re.ASCII)
ELEMENT_TEXT = re.compile(r"\s*+([^\s<]++)(?=\s*+</)")
# An unquoted value of a settings line goes on to the next white space, whatever marks it has ...
PLAIN = re.compile(r"[^\s#]\S*")
# ... unless the rest of the line reads as source code: a name, a call or an element.
SOURCE = re.compile(r"[A-Za-z_$][\w$.]*(?:(?:\(.*\)|\[.*\])[\w$.]*)?[;,()\[\]{}]*[\x20\t\r]*$", re.ASCII | re.MULTILINE)
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> float:
    """How sensitive a name is, from 0 to 1: the sum over its words, at most 1."""
    return min(1.0, sum(SENSITIVE.get(word.lower(), 0.0) for word in NAME_WORD.findall(name)))


def literal_score(value: str) -> float:
    """How much a literal looks like a secret, from 0 to 1: its entropy, halved without digits or marks."""
    if len(value) < 8 or " " in value:
        return 0.0
    counts = Counter(value)
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    return min(1.0, bits / 3.5) * (0.5 if value.isalpha() else 1.0)


def value_sites(text: str) -> Iterator[re.Match]:
    """Places where a name gets a value; only the two words before a sign are looked at closely."""
    at = 0
    while sign := SIGN.search(text, at):
        before = text[at : sign.start()].rsplit(None, 2)
        site = SITE.search(text, at + len(before[0]) if len(before) == 3 else at)
        if site.lastgroup:
            yield site
        at = site.end()


def read_value(text: str, site: re.Match) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Spans of the literals and of the bare words that make up the value given at a place."""
    if site["element"] or site["entry"]:
        inner = ELEMENT_TEXT.match(text, site.end())
        return ([inner.span(1)] if inner else []), []
    at = BEFORE.match(text, site.end()).end()
    literals, words = [], []
    if site["line"] is not None and not site["close"] and text[at : at + 1] not in ('"', "'", "`") and not SOURCE.match(text, at):
        plain, word = PLAIN.match(text, at), WORD.match(text, at)
        if plain and (not word or plain.end() > word.end()):
            return [plain.span()], []
    while True:
        if strings := STRINGS.match(text, at):
            literals.append((strings.start() + 1, strings.end() - 1))
        elif word := WORD.match(text, at):
            words.append(word.span())
        else:
            break
        more = PLUS.match(text, (strings or word).end())
        if not more:
            break
        at = more.end()
    return literals, words


def assigned_literals(text: str) -> Iterator[tuple[str, int, int]]:
    """``(name, start, end)`` of every literal that reaches a name, directly or through constants.

    A bare word stands for the value that its name was given last before, or else
    first after. A literal that reaches several names comes once, with the most
    sensitive of them. A bare word that is given no value is a literal itself.
    """
    names: list[str] = []
    literals: list[list[tuple[int, int]]] = []
    constants: list[list[int]] = []  # per place, the places that give its bare words their values
    latest: dict[str, int] = {}
    waiting: dict[str, list[tuple[int, tuple[int, int]]]] = {}
    for place, site in enumerate(value_sites(text)):
        name = site["name"] or site["pair"] or site["argument"] or site["element"]
        own, words = read_value(text, site)
        names.append(name)
        literals.append(own)
        constants.append([])
        for user, _ in waiting.pop(name, ()):
            constants[user].append(place)
        for start, end in words:
            word = text[start:end]
            if word in latest:
                constants[place].append(latest[word])
            else:
                waiting.setdefault(word, []).append((place, (start, end)))
        if own or words:
            latest[name] = place
    for uses in waiting.values():
        for user, span in uses:
            literals[user].append(span)
    seen: set[int] = set()
    for first in sorted(range(len(names)), key=lambda i: -name_score(names[i])):
        open_places = [first]
        while open_places:
            place = open_places.pop()
            if place not in seen:
                seen.add(place)
                yield from ((names[first], *span) for span in literals[place])
                open_places += constants[place]


def find_spans(text: str, threshold: float = 0.6) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all secrets in a text, in code points, by start and then kind."""
    found = []
    if HINT.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text or "(" in text or ">" in text:
        found += {
            (start, 3, end)
            for name, start, end in assigned_literals(text)
            if (score := name_score(name)) >= threshold
            and score * literal_score(JOINTS.sub("", text[start:end])) >= threshold
        }
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


SPANS = "array<struct<kind: string, start: long, end: long>>"


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, spans)`` of every row: the secrets in its whole text.

    Spans are in code points, the end exclusive, ordered by start and kind, and
    may overlap. A null or empty text has none. Repeated rows give repeated
    results; other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": kind, "start": start, "end": end} for start, kind, end in find_spans(x.as_py())]
                for x in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, shape)], ["key", "spans"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, spans {SPANS}").withColumnRenamed("key", key)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document the numbers of pattern spans, their digest, and all spans as text."""
    found = find_secrets(documents)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def masked(text: str, mask: str = "[secret]") -> str:
    """The text with every secret replaced; overlapping ones are replaced as one."""
    out, done = [], 0
    for start, _, end in find_spans(text):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def mask_secrets(documents: DataFrame, text: str = "text", size: str = "n_chars") -> DataFrame:
    """The same rows and columns with all secrets in ``text`` masked; null texts stay null.

    A column ``size``, if there is one, gets the new number of characters where the text changed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            old = batch.column(at).to_pylist()
            new = [None if x is None else masked(x) for x in old]
            batch = batch.set_column(at, text, pa.array(new, batch.schema.field(at).type))
            if (at := batch.schema.get_field_index(size)) >= 0:
                counts = zip(batch.column(at).to_pylist(), old, new, strict=True)
                sizes = [n if a == b else len(b) for n, a, b in counts]
                batch = batch.set_column(at, size, pa.array(sizes, batch.schema.field(at).type))
            yield batch

    return documents.mapInArrow(run, documents.schema)
