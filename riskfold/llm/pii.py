"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust the score.

Four kinds are found by their form alone: e-mail and IP addresses, payment card
numbers that pass the Luhn check, and international phone numbers.  Bank
account numbers must pass the mod-97 check.  National phone numbers and social
security numbers look like many other numbers, so they count only when a word
such as "call" or "ssn" stands close by.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "local_phone")
#: Characters before and after a span in which a context word changes its score.
NEARBY = 40
ACCEPTED = 0.5

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind only saves time: where a run of digits fails, its tail fails too.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Only the first four characters are consumed, as another account may begin in what follows them.
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=((?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9]))")
#: Characters in an international bank account number, by country.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")
_CONTEXT = {
    "iban": re.compile(r"\b(?:iban|account|bank|konto|cuenta|compte)\b", re.I),
    "ssn": re.compile(r"\b(?:ssn|social security)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|call|tel|mobile|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b", re.I),
}
_PRIOR = {"iban": 0.6, "ssn": 0.3, "local_phone": 0.3}
_CONTEXT_GAIN = 0.35

Span = tuple[int, int, str, float]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of an address pattern, found from each @ to both sides in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of bank account numbers, without the capitals and digits that may follow after a space.

    The country tells the length; for one that is not listed, the longest end with right check digits counts.
    """
    done = 0
    for match in _IBAN.finditer(text):
        start, stop = match.start(), match.end(1)
        while start >= done and stop > match.end():
            account = text[start:stop].replace(" ", "")
            if len(account) == _IBAN_LENGTHS.get(account[:2], max(15, len(account))) and mod_97(account):
                yield start, stop
                done = stop
            stop = text.rfind(" ", match.end(), stop)


def base_spans(text: str) -> list[Span]:
    """The spans whose form alone decides: leftmost matches of each kind that do not overlap and pass its check."""
    found: list[Span] = [(start, stop, "email", 1.0) for start, stop in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip", 1.0))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _digits(match[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*match.span(), "card", 1.0))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_digits(match[0])) <= 15:
                found.append((*match.span(), "phone", 1.0))
    return found


def context_spans(text: str) -> list[Span]:
    """Further spans, scored by a checksum where there is one and by the words around them."""
    found = []
    for kind, places in (("iban", _accounts(text)), ("ssn", (match.span() for match in _SSN.finditer(text))),
                         ("local_phone", (match.span() for match in _LOCAL_PHONE.finditer(text)))):
        for start, stop in places:
            near = text[max(0, start - NEARBY):start] + " " + text[stop:stop + NEARBY]
            score = _PRIOR[kind] + (_CONTEXT_GAIN if _CONTEXT[kind].search(near) else 0)
            if score >= ACCEPTED:
                found.append((start, stop, kind, score))
    return found


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas; places count code points, and the end is exclusive."""
    return ",".join(f"{kind}:{start}:{stop}" for start, stop, kind, _ in spans)


def _find() -> Callable[[str | None], tuple]:
    def find(text: str | None) -> tuple:
        base = in_order(base_spans(text or ""))
        spans = in_order(base + context_spans(text or ""))
        kinds = [span[2] for span in base]
        return (*map(kinds.count, BASE_KINDS), written(base), written(spans), [float(span[3]) for span in spans])

    return find


def find_personal_data(text: str = "text"):
    """A column: struct(n_email, n_ip, n_card, n_phone, base string, spans string, scores array<float>).

    ``base`` lists the spans that their form decides, which the four counts
    count; ``spans`` lists all, and ``scores`` has their scores.  A null text
    counts as empty.
    """
    return texts.per_text(_find, "n_email long, n_ip long, n_card long, n_phone long, base string, spans string, "
                                 "scores array<float>")(text)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts, all spans, and a digest of those that their form decides."""
    found = texts.documents(spark, folder).select("doc_id", find_personal_data().alias("found"))
    return found.select("doc_id", "found.n_email", "found.n_ip", "found.n_card", "found.n_phone",
                        F.sha2(F.col("found.base").cast("binary"), 256).alias("base_sha256"), "found.spans")
