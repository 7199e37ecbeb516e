"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text reports at-signs, digits, plus signs before a digit,
URL schemes and cues of identifiers such as "iban". From each anchor a small parser
expands to the boundaries of what stands there and validates it. Text without anchors,
which is nearly all of it, is never looked at again.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "address", "account")
SCHEMES = ("http://", "https://", "ftp://", "mailto:", "tel:")
#: Words that announce an identifier of a person or an account.
CUES = ("iban", "bic", "swift", "account", "konto", "compte", "cuenta", "ssn", "passport", "tax id", "vat", "customer no", "member no", "licence no", "license no")

SPAN = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s<>\"'|]+")
#: What may stand between a cue and its identifier, then the identifier.
_ACCOUNT = re.compile(r"[^\S\n]{0,3}(?:(?:no|nr|number|id)\b)?[.:#=]{0,2}[^\S\n]{0,3}([A-Z0-9](?:[ /-]?[A-Z0-9])+)", re.ASCII)

_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    words = [("@", "at"), *((d, "digit") for d in "0123456789"), *((f"+{d}", "plus") for d in "0123456789")]
    for word, what in words + [(s, "scheme") for s in SCHEMES]:
        found.add_word(word, (what, len(word)))
    for cue in CUES:
        forms = ({word, word.upper(), word.capitalize()} for word in cue.split(" "))
        for form in map(" ".join, product(*forms)):
            found.add_word(form, ("iban" if cue == "iban" else "cue", len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def iban_end(text: str, start: int, end: int) -> int | None:
    """Where the IBAN ends that starts a run of capitals and digits in groups, if its check digits are right."""
    while end > start:
        letters = re.sub("[ /-]", "", text[start:end])
        if _IBAN.fullmatch(letters) and int("".join(str(int(c, 36)) for c in letters[4:] + letters[:4])) % 97 == 1:
            return end
        end = max(text.rfind(c, start, end) for c in " /-")  # perhaps the last group is another word
    return None


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind, then start, in code points.

    Spans of one kind never overlap; those of different kinds may.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    past = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start
    run = -1  # end of the last run of digits that was tried as an IP address

    for last, (what, length) in _anchors().iter(text):
        at = last + 1 - length
        if what == "digit":
            if at >= run and at >= past["ip"]:
                match = _IP.match(text, at)
                run = at + 1
                if match:
                    past["ip"] = match.end()
                    if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match[0].split(".")):
                        found["ip"].append(match.span())
                else:
                    while run < len(text) and "0" <= text[run] <= "9":
                        run += 1
            if at >= past["card"]:
                match = _CARD.match(text, at)
                past["card"] = match.end() if match else at + 1
                if match and match.end() - at >= 13:
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        found["card"].append(match.span())
        elif what == "at":
            start = at
            while start > past["email"] and _LOCAL.match(text, start - 1):
                start -= 1
            match = _DOMAIN.match(text, at + 1)
            if start < at and match:
                found["email"].append((start, match.end()))
                past["email"] = match.end()
            else:
                past["email"] = max(past["email"], at + 1)
        elif what == "plus":
            match = _PHONE.match(text, at)
            if match and at >= past["phone"]:
                past["phone"] = match.end()
                if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
                    found["phone"].append(match.span())
        elif what == "scheme" and at >= past["address"]:
            match = _URL.match(text, last + 1)
            if match and (address := match[0].rstrip(".,;:!?)]}")):
                past["address"] = last + 1 + len(address)
                found["address"].append((at, past["address"]))
        elif what in ("cue", "iban") and at >= past["account"] and not (at and text[at - 1].isalnum()) and not text[last + 1 : last + 2].isalpha():
            match = _ACCOUNT.match(text, last + 1)
            if match and sum(c.isdigit() for c in match[1]) >= 5:
                end = iban_end(text, *match.span(1)) if what == "iban" else match.end()
                if end:
                    found["account"].append((match.start(1), end))
                    past["account"] = end
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def _spans(texts: pa.Array) -> pa.Array:
    def each() -> Iterator[list[dict]]:
        for text in texts:
            yield [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text.as_py() or "")]

    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array(each(), pa.list_(kind))


def personal_data(text: Column) -> Column:
    """All spans of personal data in a text column: an array of kind, start and end.

    The array is empty for a null or empty text. Offsets count code points; end is exclusive.
    """
    return F.arrow_udf(_spans, SPAN)(text)
