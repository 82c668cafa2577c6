"""Secrets in texts: known forms, and strings that compression cannot explain.

Passwords and keys that follow a known form are found by pattern. Beyond these, a
long string soon after a word like ``auth`` or ``key``, or in a list or key block that it
opens, is measured: zstandard, primed with
common identifiers and with the text around the string, compresses it, and what it
adds to an empty frame is compared with what a random string of its characters and length
adds. Words, paths and names that occur nearby cost a few bytes; random keys cost as much
as others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Matches run to the end of their characters, so asking for the length at once finds the same ones.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Characters between a word that announces secrets and a string, or between two such strings, at most.
REACH = 24
WORDS = ("auth authorization bearer credential credentials key keys login pass passwd password private pwd secret secrets "
         "session signature token tokens").split()
#: Whole parts of names only: ``apiKey``, ``API_KEY`` and ``key``, but not ``monkey``.
PART = rf"(?:(?<![A-Za-z])(?i:{'|'.join(WORDS)})|(?<=[a-z])(?:{'|'.join(w.capitalize() for w in WORDS)}))(?![a-z])"
#: The head of a key block, or a word that announces secrets and the bracket that it opens, if any.
SENSITIVE = re.compile(rf"(-----)BEGIN [A-Z0-9 ]{{0,40}}KEY[A-Z ]{{0,10}}-----|{PART}(?=(?:[^\[({{]{{0,{REACH}}}([\[({{]))?)", re.A)
#: What each match of ``ASSIGN`` and ``SENSITIVE`` begins with, in lower case.
BEGINNINGS = ["-----begin", "api", *(w for w in WORDS if not any(w != v and w.startswith(v) for v in WORDS))]
CLOSING = {"-----": "-----END", "[": "]", "(": ")", "{": "}"}
STRING = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
#: A sensitive name that is set without a space, as in ``AUTH_KEY=...``.
NAMED = re.compile(rf"[\w.-]{{0,40}}?{PART}[\w.-]{{0,{REACH}}}=(?=.{{16}})", re.A)
#: The parts of a name: words in one case, capitals, numbers.
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
#: Five consonants in a row are rare in words, and usual in random letters.
CONSONANTS = re.compile(r"[^aeiouy]{5}")

#: Names and words that code and settings are full of.
IDENTIFIERS = """
access_key account address application argument authentication authorization boolean bucket callback certificate
client_id client_secret cluster collection column config configuration connection connection_string container
content-type context controller database default description development directory document element endpoint
environment exception expression expires_in filename function generator get_access_token getElementById handler
hostname identifier implementation import initialize instance integer interface javascript library localhost
manager message metadata middleware namespace number object operation organization parameter password permission
placeholder private_key production project_id property protocol public_key python query refresh_token reference
region repository request resource response return schema secret_key security select self.session server service
session_id settings signature static string subscription template timestamp token_type transaction undefined
username utf-8 validate value variable version warning webhook website window workspace your_api_key_here
http://www. https://api. .com/ .org/ .json .yaml .html 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
""".encode()

#: Sets of characters that keys are made of, the narrowest first.
ALPHABETS = ["0123456789ABCDEF", "0123456789abcdef", digits + ascii_uppercase, digits + ascii_lowercase,
             digits + ascii_letters, digits + ascii_letters + "+/_=.-"]

AROUND = 1000
NOVEL_SHARE = 0.8


def marginal_bytes(candidate: str, around: str, identifiers: bytes = IDENTIFIERS) -> int:
    """Bytes that ``candidate`` adds to a zstandard frame primed with ``identifiers`` and ``around``."""
    primer = zstandard.ZstdCompressionDict(identifiers + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False, write_dict_id=False)
    return len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))


@lru_cache(10_000)
def random_bytes(alphabet: str, length: int) -> int:
    """The fewest bytes that one of three random strings adds."""
    random = Random(length)
    return min(marginal_bytes("".join(random.choices(alphabet, k=length)), "") for _ in range(3))


def is_name(candidate: str) -> bool:
    """Whether a string is put together from words, as names of functions, files and hosts are.

    Three quarters of it must be words that can be spoken, of 3 to 20 letters, and the marks between them.
    """
    parts = NAME_PARTS.findall(candidate)
    spoken = sum(len(p) for p in parts if 3 <= len(p) <= 20 and re.search("[aeiouy]", p, re.I) and not CONSONANTS.search(p.lower()))
    return spoken + len(candidate) - sum(map(len, parts)) >= 0.75 * len(candidate)


def is_address(text: str, start: int) -> bool:
    """Whether the string at ``start`` belongs to a web or mail address."""
    return text.startswith(("//", "www."), start) or text.endswith(("@", "://"), 0, start)


def beginnings(text: str) -> list[int]:
    """Where in ``text`` one of ``BEGINNINGS`` stands, in any case.

    Most texts have none. Searching for plain words is far faster than trying a pattern at every character.
    """
    small, found = text.replace("\u0130", "I").lower(), []  # the only letter that becomes two in lower case
    for word in BEGINNINGS:
        start = small.find(word)
        while start >= 0:
            found.append(start)
            start = small.find(word, start + 1)
    return sorted(found)


def matches_at(pattern: re.Pattern[str], text: str, starts: Iterable[int]) -> Iterator[re.Match[str]]:
    """The matches that ``pattern.finditer`` gives if none begins elsewhere than at ``starts``, which ascend."""
    end = 0
    for start in starts:
        if start >= end and (m := pattern.match(text, start)):
            end = m.end()
            yield m


def announced_strings(text: str, strings: Iterable[tuple[int, int]], words: Iterator[re.Match[str]]) -> Iterator[tuple[int, int]]:
    """(start, end) of those long ``strings`` that are in a sensitive context, across line breaks.

    The context reaches a little beyond each sensitive word and each string in it, and
    to the end of a list or key block that begins there.
    """
    word, reach, closed = next(words, None), -1, -1
    for start, end in strings:
        while word and word.end() <= start:
            opening = 1 if word[1] else 2
            if word[opening] and word.start(opening) >= closed:
                closed = text.find(CLOSING[word[opening]], word.end())
                closed = len(text) if closed < 0 else closed
            reach = max(reach, word.end() + REACH, closed)
            word = next(words, None)
        if named := NAMED.match(text, start, end):
            start = named.end()
            reach = max(reach, start)
        if start <= reach:
            reach = max(reach, end + REACH)
            yield start, end


def find_secrets(text: str, novel_share: float = NOVEL_SHARE) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in ``text``, by start and then in order of ``KINDS``.

    Positions count code points; ends are exclusive. Matches of one kind do not
    overlap, those of different kinds may. A string is ``novel`` if nothing else
    covers part of it, its context is sensitive, it is neither an address nor a name
    made of words, and it adds at least ``novel_share`` of what a random string would to
    the text around.
    """
    starts, strings = beginnings(text), [m.span() for m in STRING.finditer(text)]
    found = [(m.start(), "assign", m.end()) for m in matches_at(ASSIGN, text, starts) if len(m[2]) >= 6]
    for span in strings:  # the characters of access keys and hex numbers are among theirs
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text, *span)]
        found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text, *span)]
    known, next_known, covered = sorted((start, end) for start, _, end in found), 0, 0
    for start, end in announced_strings(text, strings, matches_at(SENSITIVE, text, starts)):
        while next_known < len(known) and known[next_known][0] < end:
            covered = max(covered, known[next_known][1])
            next_known += 1
        candidate = text[start:end]
        if covered > start or not re.search("[A-Za-z]", candidate) or is_address(text, start) or is_name(candidate):
            continue
        # Copies of the string do not explain it; the wider cut keeps parts of copies out.
        size = end - start
        before, after = (part.replace(candidate, "\n" * size) for part in (text[max(0, start - AROUND - size):start], text[end:end + AROUND + size]))
        around = before[-AROUND:] + after[:AROUND]
        alphabet = next(a for a in ALPHABETS if set(candidate) <= set(a))
        if marginal_bytes(candidate, around) >= novel_share * random_bytes(alphabet, size):
            found.append((start, "novel", end))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def _listed(spans: Iterable[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                 novel_share: float = NOVEL_SHARE) -> DataFrame:
    """Secrets of every row of ``docs``: id, one count per kind, base_sha256, spans.

    ``spans`` lists all secrets as ``kind:start:end``, joined by commas;
    ``base_sha256`` is the SHA-256 of that list without the novel ones, to compare
    scans without carrying secrets' places. A null text counts as empty: no
    secrets. Every row gives one row, repeated rows too.
    """
    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                spans = find_secrets(value or "", novel_share)
                kinds = [kind for _, kind, _ in spans]
                base = _listed(s for s in spans if s[1] != "novel")
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), _listed(spans)))
            out = pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    id_type = docs.schema[id_column].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    found = narrow.mapInPandas(scan, f"id {id_type}, {counts}, base_sha256 string, spans string")
    return found.withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: doc_id, n_assign, n_access, n_hex, n_novel, base_sha256, spans."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
