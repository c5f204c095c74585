"""Format-preserving pseudonyms for personal data in texts.

Personal values are found by their format and validated (check digits, number
ranges, calendar).  Each one is replaced by another valid value of the same
format, chosen by a keyed Feistel permutation.  So one value gets the same
pseudonym in every document, different values never share one, and nobody
without the key can reverse it.

=========  =================================================================
card       13 to 19 digits with a valid Luhn digit; stays valid
iban       valid modulo 97; country kept, check digits recomputed
phone      numbers with ``+`` and country code (which is kept) or a bracketed
           area code; North American ones also without, if their area and
           exchange codes are valid, and valid codes stay valid
ssn        ``ddd-dd-dddd`` outside the ranges never issued
ip         IPv4 addresses
date       calendar dates of 1900 to 2099; stay in that span
email      letters and digits of the name before the ``@``
secret     access keys, and values given as ``password=`` or ``token=``
=========  =================================================================
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import read_table

KEY_SETTING = "spark.ledgerlens.pseudonymKey"

_ROUNDS = 8
#: Before a digit of a phone number.
_GAP = r"(?:[ ./-]|\)[ ]?|[ ]?\()?"
#: What begins another value and so does not continue a phone number of unknown length.
_OTHER = r"""(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3} | [0-9]{4}-[0-9]{2}-[0-9]{2} | [0-9]{2}[./][0-9]{2}[./][0-9]{4}
    | [0-9]{3}-[0-9]{2}-[0-9]{4} | [0-9]{13} | (?:[0-9]{4}[ -]){3}[0-9]{1,7}(?![ -]?[0-9]))"""
#: Country codes whose numbers have 9 or 10 digits, then all others but +1; and area codes in brackets.
_ABROAD = rf"""(?:\+(?:3[134]|351|41|48|5[16]|61)(?:[ ]?\(0\))?(?:{_GAP}[0-9]){{9}}(?![0-9])
    | \+(?:7|44|52|57|91)(?:[ ]?\(0\))?(?:{_GAP}[0-9]){{10}}(?![0-9])
    | \+[2-9](?:(?![ ]{_OTHER}){_GAP}[0-9]){{7,14}}(?![0-9])
    | \(0[0-9]{{1,4}}\)[ ]?(?:[0-9]{{3}}-[0-9]{{4}} | (?!{_OTHER})[0-9](?:(?![ ]{_OTHER})[ ]?[0-9]){{4,8}}(?:-[0-9]{{1,5}})?)(?![0-9]))"""
#: The part of such a number that stays.
_PREFIX = re.compile(r"\(0|\+(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})(?:[ ]?\(0\))?")
#: Countries by the length of their IBANs.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: An IBAN ends where its country's length says, whatever words or numbers follow.
_IBANS = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[ ]?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + f"[ ]?[A-Z0-9]{{{n % 4}}}" * (n % 4 > 0)
    for n, countries in _IBAN_LENGTHS.items()
)
_FORMATS = re.compile(
    r"""(?<![0-9A-Za-z])(?:
      (?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    | (?=[A-Z]{2}[0-9])(?P<iban>(?:"""
    + _IBANS
    + r""")(?![0-9A-Za-z]) | [A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![0-9A-Za-z]))
    | (?P<secret>(?:AKIA|ASIA)[A-Z0-9]{16}(?![0-9A-Za-z])
        | (?i:password|passwd|token|secret|api_?key)[ ]?[=:][ ]?["']?[A-Za-z0-9+/_-]{8,})
    | (?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-]) | [0-9]{2}[./][0-9]{2}[./][0-9]{4}(?![0-9]))
    | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-]))
    | (?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9]))
    | (?P<phone>(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]))
    | (?=[+(])(?P<abroad>"""
    + _ABROAD
    + r""")
    | (?P<card>(?:[0-9]{13,19} | (?:[0-9]{4}[ -]){3}[0-9]{1,7} | [0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9]))
    )
    | (?<![0-9A-Za-z+])(?P<phone_plus>\+1[ .-]?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![0-9]))""",
    re.X,
)
#: What a text must hold for any format to occur in it.
_HINT = r"[0-9@]|(?i:password|passwd|token|secret|api_?key)"
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73049


class Pseudonymiser:
    """Replaces personal values in texts under one key."""

    def __init__(self, key: bytes):
        self._key = blake2b(key, digest_size=32).digest()

    def permute(self, number: int, size: int, kind: str) -> int:
        """Another number below ``size``: a permutation that depends on key and kind (balanced Feistel, cycle-walking)."""
        side = isqrt(size - 1) + 1
        while True:
            left, right = divmod(number, side)
            for turn in range(_ROUNDS):
                said = blake2b(f"{kind}/{size}/{turn}/{right}".encode(), key=self._key, digest_size=24).digest()
                left, right = right, (left + int.from_bytes(said)) % side
            number = left * side + right
            if number < size:
                return number

    def _characters(self, text: str, kind: str, digits: str = "0123456789") -> str:
        """Permute the letters and digits of ``text``, each within its class; other characters stay."""
        classes = [next((c for c in (digits, _UPPER, _LOWER) if x in c), None) for x in text]
        number, size = 0, 1
        for x, own in zip(text, classes, strict=True):
            if own:
                number, size = number * len(own) + own.index(x), size * len(own)
        if size == 1:
            return text
        number = self.permute(number, size, kind)
        out = []
        for x, own in zip(reversed(text), reversed(classes), strict=True):
            if own:
                number, place = divmod(number, len(own))
                x = own[place]
            out.append(x)
        return "".join(reversed(out))

    def replace(self, text: str) -> tuple[str, int]:
        """``text`` with pseudonyms, and how many values were replaced."""
        done, count, copied, at = [], 0, 0, 0
        while found := _FORMATS.search(text, at):
            new = getattr(self, f"_{found.lastgroup.removesuffix('_plus')}")(found.group())
            if new is None:  # not valid; another value may begin inside it
                at = found.start() + 1
                continue
            done += text[copied : found.start()], new
            count, copied, at = count + 1, found.end(), found.end()
        return "".join([*done, text[copied:]]), count

    # One method per format: the pseudonym, or None if the value is not valid.

    def _email(self, value: str) -> str:
        name, _, host = value.partition("@")
        return f"{self._characters(name, 'email')}@{host}"

    def _secret(self, value: str) -> str:
        if value[:4] in ("AKIA", "ASIA") and len(value) == 20:
            return value[:4] + self._characters(value[4:], "secret")
        at = re.match(r"[A-Za-z_]+[ ]?[=:][ ]?[\"']?", value).end()
        return value[:at] + self._characters(value[at:], "secret")

    def _iban(self, value: str) -> str | None:
        plain = value.replace(" ", "")
        if not 15 <= len(plain) <= 34 or _mod97(plain[4:] + plain[:4]) != 1:
            return None
        own = self._characters(plain[4:], "iban")
        check = 98 - _mod97(own + plain[:2] + "00")
        return _like(value, f"{plain[:2]}{check:02}{own}")

    def _card(self, value: str) -> str | None:
        digits = re.sub("[^0-9]", "", value)
        if _luhn(digits[:-1]) != digits[-1] or not digits.strip("0"):
            return None
        own = self._digits(digits[:-1], "card")
        return _like(value, own + _luhn(own))

    def _digits(self, digits: str, kind: str) -> str:
        return str(self.permute(int(digits), 10 ** len(digits), kind)).zfill(len(digits))

    def _phone(self, value: str) -> str | None:
        digits = re.sub("[^0-9]", "", value)
        own = digits[-10:]
        valid = lambda x: x[0] not in "01" and x[3] not in "01"
        as_before = valid(own)
        if not as_before and not re.search(r"[+(]", value):
            return None
        while True:
            own = self._digits(own, "phone")
            if valid(own) == as_before:
                return _like(value, digits[:-10] + own)

    def _abroad(self, value: str) -> str:
        at = _PREFIX.match(value).end()
        return value[:at] + _like(value[at:], self._digits(re.sub("[^0-9]", "", value[at:]), "phone"))

    def _ssn(self, value: str) -> str | None:
        digits = value.replace("-", "")
        valid = lambda x: x[:3] not in ("000", "666") and x[0] != "9" and x[3:5] != "00" and x[5:] != "0000"
        if not valid(digits):
            return None
        while True:
            digits = self._digits(digits, "ssn")
            if valid(digits):
                return _like(value, digits)

    def _ip(self, value: str) -> str | None:
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.permute(int.from_bytes(parts), 1 << 32, "ip").to_bytes(4)))

    def _date(self, value: str) -> str | None:
        for form in ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y", "%m.%d.%Y"):
            try:
                day = dt.datetime.strptime(value, form).toordinal() - _FIRST_DAY
            except ValueError:
                continue
            if not 0 <= day < _DAYS:
                return None
            return dt.date.fromordinal(self.permute(day, _DAYS, "date") + _FIRST_DAY).strftime(form)
        return None


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _like(pattern: str, characters: str) -> str:
    """``characters`` laid out with the separators of ``pattern``."""
    rest = iter(characters)
    return "".join(next(rest) if x.isalnum() else x for x in pattern)


def _mod97(text: str) -> int:
    return int("".join(str(int(x, 36)) for x in text)) % 97


def _luhn(digits: str) -> str:
    """The check digit that follows ``digits``."""
    doubled = [sum(divmod(2 * int(x), 10)) if i % 2 == 0 else int(x) for i, x in enumerate(reversed(digits))]
    return str(-sum(doubled) % 10)


def session_key(spark: SparkSession) -> bytes:
    """The key in the session's ``spark.ledgerlens.pseudonymKey``.

    Without one a fresh random key is made: equal values are then linked
    within one result only.
    """
    return (spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)).encode()


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_replaced``, the number of values replaced in each.

    Null texts stay null.  Values that fail validation stay as they are.
    A column named ``n_replaced`` is replaced.
    """

    @F.arrow_udf("text string, n int")
    def replace(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Pseudonymiser(key)
        for column in columns:
            done = [(None, 0) if x is None else own.replace(x) for x in column.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int32())], ["text", "n"]
            )

    possible = F.when(F.col(text).rlike(_HINT), F.col(text))
    return docs.withColumn("_new", replace(possible)).withColumns(
        {text: F.coalesce("_new.text", text), "n_replaced": F.col("_new.n")}
    ).drop("_new")


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id, text, n_replaced``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark))
