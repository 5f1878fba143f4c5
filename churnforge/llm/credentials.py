"""Find credentials in texts: fixed patterns, and values that would take many guesses.

Three patterns always count: assignments to a secret's name, cloud access keys and long
hexadecimal runs. A fourth kind, ``guess``, covers any other value in a credential context
(after words such as "passphrase" or "client_secret", with symbols and quotes allowed) whose
cheapest segmentation into common words, dates, repeats, keyboard walks and brute-force
characters still costs an attacker many guesses. Placeholders and plain words cost few.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.batches import map_rows, read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A name and the sign that gives it a value. Each run of name characters is read once, whatever its length.
NAMED = re.compile(r"""(?<![\w.-])([\w.-]++(?:\x20(?:access|key|value)\b){0,3}+)["']?[\x20\t]*+[:=][\x20\t]*+""", re.I | re.A)
#: Words that make a name announce a credential. Further parts may follow: SECRET_KEY, secretKey, token2, password-value.
ANNOUNCES = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|auth)[\x20_.-]?key)"""
    r"""(?:(?![a-z])|(?=key|value)|(?-i:(?<=[a-z])(?=[A-Z])))""", re.I | re.A)
#: A value: quoted, or up to the next white space.
VALUE = re.compile(r""""([^"\n]+)"|'([^'\n]+)'|([^\s"']+)""", re.A)
#: A link that names no user and carries no parameters: it is public, however long.
PLAIN_LINK = re.compile(r"https?://[\w.-]+(?::\d+)?(?:/[\w./~-]*)?", re.A)

KINDS = ("assign", "access", "hex", "guess")
#: log10 of the guesses from which a value counts as a secret.
SECRET_GUESSES = 10.0

#: Words that guessers try first, most common first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "login", "letmein", "secret", "token", "dragon", "monkey", "master",
    "shadow", "sunshine", "princess", "football", "baseball", "superman", "batman", "iloveyou", "trustno", "hello",
    "freedom", "whatever", "starwars", "computer", "internet", "summer", "winter", "spring", "autumn", "january",
    "february", "march", "april", "june", "july", "august", "september", "october", "november", "december", "monday",
    "friday", "sunday", "love", "money", "test", "demo", "example", "sample", "changeme", "change", "default", "user",
    "root", "guest", "public", "private", "key", "pass", "your", "here", "none", "null", "true", "false", "undefined",
    "required", "optional", "string", "value", "enter", "insert", "replace", "placeholder", "redacted", "xxxx", "todo",
    "the", "this", "that", "with", "from", "and", "for", "not", "new", "old", "my", "is", "to", "of", "in",
)
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
PLAIN_LETTERS = str.maketrans("@4310$57!", "aaeiossti")
DATE = re.compile(
    r"(?:19|20)\d\d(?:([-/._]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01]))?"
    r"|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)?\d\d")

_WORD_COST = {word: math.log10(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}
_LONGEST_WORD = max(map(len, COMMON_WORDS))
_STEPS = {a + b for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[::-1], row[::-1][1:])]}


def _run_end(text: str, start: int, joined) -> int:
    end = start + 1
    while end < len(text) and joined(text[end - 1], text[end]):
        end += 1
    return end


def guesses_log10(value: str) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` costs (0 for an empty value).

    ``best[i]`` is the least cost of the first i characters; every segment that starts at i is
    tried from there. A segment costs its rank or number of forms, and one more factor of two for
    the attacker's choice of its kind. Linear in the length, so values of any length are scored whole.
    """
    size = len(value)
    lower = value.lower()
    plain = lower.translate(PLAIN_LETTERS)
    best = [0.0] + [math.inf] * size
    walk_until = same_until = 0
    choice = math.log10(2)

    def reach(start: int, end: int, cost: float) -> None:
        best[end] = min(best[end], best[start] + cost + choice)

    for i in range(size):
        char = value[i]
        brute = 1.0 if char.isdigit() or "a" <= char <= "z" else 1.4 if "A" <= char <= "Z" else 1.6
        best[i + 1] = min(best[i + 1], best[i] + brute)
        for end in range(i + 2, min(size, i + _LONGEST_WORD) + 1):
            if (cost := _WORD_COST.get(lower[i:end])) is not None:
                reach(i, end, cost + (0 if value[i:end] == lower[i:end] else 0.5))
            elif (cost := _WORD_COST.get(plain[i:end])) is not None:
                reach(i, end, cost + 1)
        if i >= same_until and (same_until := _run_end(lower, i, lambda a, b: a == b)) - i >= 3:
            reach(i, same_until, brute + math.log10(same_until - i))
        if i >= walk_until - 1 and (walk_until := _run_end(lower, i, lambda a, b: a + b in _STEPS)) - i >= 3:
            reach(i, walk_until, 1.5 + math.log10(walk_until - i))
        if char.isdigit() and (date := DATE.match(value, i)):
            reach(i, date.end(), 2.1 if date.end() - i == 4 else 4.3)
    return best[size]


def _announced_values(text: str) -> Iterator[re.Match]:
    """Matches of ``VALUE`` after names that announce a credential; names inside such a value don't count."""
    done = 0
    for name in NAMED.finditer(text):
        if name.start() >= done and ANNOUNCES.search(name[1]) and (value := VALUE.match(text, name.end())):
            done = value.end()
            yield value


def find_secrets(text: str) -> list[tuple[int, str, int, float]]:
    """(start, kind, end, log10 of guesses) of every secret, by start and then by kind as in ``KINDS``."""
    found = [(m.start(), 0, m.end(), guesses_log10(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), guesses_log10(m[0])) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), guesses_log10(m[0])) for m in HEX.finditer(text)]
    known, seen, covered = sorted((start, end) for start, _, end, _ in found), 0, 0
    for m in _announced_values(text):
        start, end = m.span(m.lastindex)
        while seen < len(known) and known[seen][0] <= start:
            covered, seen = max(covered, known[seen][1]), seen + 1
        if covered >= end or PLAIN_LINK.fullmatch(m[m.lastindex].rstrip(",;)")):
            continue  # a fixed pattern has all of this value already, or it is no secret
        if (guesses := guesses_log10(m[m.lastindex])) >= SECRET_GUESSES:
            found.append((start, 3, end, guesses))
    return [(start, KINDS[kind], end, guesses) for start, kind, end, guesses in sorted(found)]


def mask_secrets(text: str, mask: str = "[SECRET]") -> str:
    """``text`` with every secret replaced; overlapping secrets become one mask."""
    parts, done = [], 0
    for start, _, end, _ in find_secrets(text):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if done else text


def joined_spans(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end, *_ in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text; other columns are ignored).

    ``spans`` lists kind:start:end in code points, end exclusive; ``n_assign``, ``n_access``,
    ``n_hex`` and ``n_guess`` count them by kind; ``base_sha256`` is the hash of the first three
    kinds' spans; ``most_guesses_log10`` is the cost of the hardest value. Null and empty texts have
    no secrets (null cost); rows with a null doc_id and repeated rows are scanned like any other.
    """

    def start():
        def scan(doc_id, text):
            spans = find_secrets(text or "")
            base = joined_spans([s for s in spans if s[1] != "guess"])
            counts = [sum(s[1] == kind for s in spans) for kind in KINDS]
            return (doc_id, *counts[:3], hashlib.sha256(base.encode()).hexdigest(), joined_spans(spans), counts[3],
                    max((s[3] for s in spans), default=None))

        return scan

    return map_rows(docs.select("doc_id", "text"), start, {
        "doc_id": "long", "n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string",
        "spans": "string", "n_guess": "long", "most_guesses_log10": "double"})


def mask_document_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` masked and ``n_chars`` counted anew; every row and column stays."""
    masked = F.pandas_udf(lambda texts: texts.map(mask_secrets, na_action="ignore"), "string")
    return (docs.withColumn("text", masked("text"))
            .withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long"))
                        .otherwise(F.col("n_chars"))))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, for removal before training."""
    return scan_secrets(read_table(spark, folder, "documents"))
