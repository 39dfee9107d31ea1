"""Personal data in texts: patterns propose spans, checksums confirm, nearby words weigh in.

Every kind of data has rules.  A rule's pattern proposes spans, its test (a range, a
number of digits, a Luhn or mod-97 checksum) throws out those that cannot be meant,
and words near a span raise or lower its score.  A rule that is sure by itself starts
high; a weak one, such as a telephone number without a country code, needs a word like
"call" beside it.

Patterns run over whole texts in time that grows with their length, also where one
word or number fills the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.shingles import text_slices
from wayfarer.sources.tables import read_table

Span = tuple[int, int]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

# Words that speak against personal data beside a number, in any rule.
AGAINST = frozenset({"version", "release", "isbn", "doi", "build"})
FOR_WORD, AGAINST_WORD = 0.4, -0.2
# Characters before and after a span in which words count as near.
BEFORE, AFTER = 40, 20
_WORD = re.compile(r"[^\W\d_]+")


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their at sign outwards."""
    free = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def matches(pattern: str) -> Callable[[str], Iterator[Span]]:
    """The leftmost matches of a pattern that do not overlap."""
    compiled = re.compile(pattern)
    return lambda text: (found.span() for found in compiled.finditer(text))


def digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def _at_most_255(part: str) -> bool:
    plain = part.lstrip("0")
    return len(plain) <= 3 and int(plain or 0) <= 255


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the two check digits of an international account number are right."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _has(least: int, most: int) -> Callable[[str], bool]:
    return lambda span: least <= len(digits(span)) <= most


def _card(least: int, most: int) -> Callable[[str], bool]:
    return lambda span: least <= len(digits(span)) <= most and luhn(digits(span))


def _mixed(span: str) -> bool:
    return any(c.isdigit() for c in span) and any(c.isalpha() for c in span)


class Rule(NamedTuple):
    """How one form of personal data is found.

    `sure` rules stand by themselves: a word against them lowers their score, but not
    below the usual threshold.
    """

    kind: str
    propose: Callable[[str], Iterator[Span]]
    confirm: Callable[[str], bool]
    score: float
    words: frozenset[str] = frozenset()
    sure: bool = False


_CARD_WORDS = frozenset("card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split())
_PHONE_WORDS = frozenset("phone telephone tel call mobile cell fax telefon anrufen handy téléphone teléfono móvil".split())
_SECRET_WORDS = frozenset("token key apikey secret password passwd pwd passwort credential bearer contraseña".split())
_BANK_WORDS = frozenset("iban account bank konto compte cuenta".split())

RULES = (
    Rule("email", emails, bool, 0.9, sure=True),
    Rule(
        "ip",
        matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda span: all(_at_most_255(part) for part in span.split(".")),
        0.8,
        frozenset("ip address host server client".split()),
        sure=True,
    ),
    Rule("card", matches(r"[0-9](?:[ -]?[0-9])++"), _card(16, 19), 0.8, _CARD_WORDS, sure=True),
    Rule("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]"), _has(8, 15), 0.8, _PHONE_WORDS, sure=True),
    Rule("card", matches(r"[0-9](?:[ -]?[0-9])++"), _card(13, 15), 0.3, _CARD_WORDS),
    Rule(
        "phone",
        matches(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
        _has(10, 10),
        0.3,
        _PHONE_WORDS,
    ),
    Rule(
        "iban",
        matches(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
        mod_97,
        0.7,
        _BANK_WORDS,
    ),
    Rule("secret", matches(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"), _mixed, 0.3, _SECRET_WORDS),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))
_SPANS = "array<struct<kind:string,start:long,end:long,score:double,sure:boolean>>"


def _weigh(text: str, start: int, end: int, rule: Rule) -> float:
    near = set(_WORD.findall(f"{text[max(0, start - BEFORE) : start]} {text[end : end + AFTER]}".lower()))
    return rule.score + FOR_WORD * bool(near & rule.words) + AGAINST_WORD * bool(near & AGAINST)


def spans_of(text: str, threshold: float = 0.5) -> list[tuple[str, int, int, float, bool]]:
    """The personal data of one text: kind, start, end (exclusive), score, and whether the
    rule is sure by itself; by kind as listed, then start.

    A span of a weaker rule that touches one found before is left out.
    """
    found = []
    taken = bytearray(len(text))
    for rule in RULES:
        for start, end in rule.propose(text):
            if not rule.confirm(text[start:end]):
                continue
            score = _weigh(text, start, end, rule)
            if score < threshold or (not rule.sure and taken.find(1, start, end) >= 0):
                continue
            found.append((rule.kind, start, end, round(min(score, 1.0), 2), rule.sure))
            taken[start:end] = b"\1" * (end - start)
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """The personal data of every text: the id and `spans`.

    Spans count code points.  One row per input row, also for repeated rows and null
    ids; a null or empty text has no spans.  Other columns of `docs` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["kind", "start", "end", "score", "sure"]
    span_type = pa.list_(pa.struct(list(zip(names, [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()]))))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                spans = [
                    [dict(zip(names, span)) for span in spans_of(text or "", threshold)]
                    for text in part["text"].to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(spans, span_type)], ["id", "spans"])

    return rows.mapInArrow(search, f"id {kind}, spans {_SPANS}").withColumnRenamed("id", id_col)


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_digests(found: DataFrame) -> DataFrame:
    """How many spans of each common kind the sure rules found in every document, a hash
    of these, and the list of all spans."""
    sure = F.filter("spans", lambda s: s["sure"])
    return found.select(
        "doc_id",
        *[_count(sure, kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(_listed(sure), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    return personal_data_digests(find_personal_data(read_table(spark, root, "documents", ["doc_id", "text"])))
