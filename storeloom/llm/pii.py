"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Regular expressions propose spans; validators (the Luhn sum for cards, mod-97
for bank account numbers, ranges for addresses) drop false ones; words near a
span raise its score. E-mail addresses, IP addresses, card numbers and phone
numbers are reported whenever they are valid. Bank accounts and identity
numbers are reported when their score reaches a threshold.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeloom.llm.texts import map_values

# In the order in which spans are listed; the first four need no context.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
ALWAYS_REPORTED = 4

# An address is found from its @: the local part is what stands before it, so
# long runs of letters are never scanned twice.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.8, "national_id": 0.3}
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("address", "host", "server", "ip"),
    "card": ("card", "credit", "visa", "payment"),
    "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank"),
    "national_id": ("ssn", "social security", "identity", "tax"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4
THRESHOLD = 0.6

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType()),
]))


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str):
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def _proposals(text: str):
    """Valid spans as (kind, start, end)."""
    for a, b in _emails(text) if "@" in text else ():
        yield "email", a, b
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.groups()):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        # Words in capitals may follow the number: the longest valid beginning counts.
        ends = [i + 1 for i, c in enumerate(m[0]) if c != " " and (i + 1 == len(m[0]) or m[0][i + 1] == " " or i >= 14)]
        for end in reversed(ends):
            account = m[0][:end].replace(" ", "")
            if 15 <= len(account) <= 34 and m[0][end:end + 1] in ("", " ") and mod97(account):
                yield "iban", m.start(), m.start() + end
                break
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Spans of personal data in one text, in the order of ``KINDS`` and of place."""
    found = []
    for kind, start, end in _proposals(text):
        near = text[max(0, start - CONTEXT_CHARS):start].lower() + " " + text[end:end + CONTEXT_CHARS].lower()
        score = min(1.0, PRIOR[kind] + CONTEXT_BONUS * any(re.search(rf"\b{w}", near) for w in CONTEXT[kind]))
        if kind in KINDS[:ALWAYS_REPORTED] or score >= THRESHOLD:
            found.append((kind, start, end, score))
    return found


def personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Return the ``keep`` columns and ``found``, the spans of personal data of each whole text.

    Offsets count code points, the end is exclusive. A null text counts as
    empty and has no spans. Repeated rows each give a row; columns not in
    ``keep`` play no part, whatever their names.
    """
    def make():
        return lambda value: ([dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(value or "")],)

    return map_values(docs, keep, F.col(text), make, [T.StructField("found", SPANS)])
