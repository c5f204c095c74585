"""Text rules for chat requests and findings: account ids, masking, scrubbing, screening.

Word boundaries are spelled with ASCII look-arounds rather than ``\\b`` so a
letter outside ASCII (``éC1234567``) never hides an id from the mask.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that glue to a word: an id or term must not touch one of these.
_WORD = "A-Za-z0-9_"

# An account id: upper-case C (customer) or M (merchant) and at least five digits.
ACCOUNT_ID_PATTERN = rf"(?<![{_WORD}])[CM][0-9]{{5,}}(?![{_WORD}])"

# The same id, split into the parts a mask keeps: first letter and last two digits.
_MASKABLE_ID = rf"(?<![{_WORD}])([CM])[0-9]{{3,}}([0-9]{{2}})(?![{_WORD}])"

# What replaces an internal term in a finding.
TERM_PLACEHOLDER = "[internal]"


def normalize_text(c: Column, upper: bool = False) -> Column:
    """Trim the space U+0020 at both ends (tabs stay), upper-casing first when asked."""
    return F.trim(F.upper(c)) if upper else F.trim(c)


def extract_account_id(text: Column) -> Column:
    """Leftmost account id in the text, or NULL if there is none."""
    return F.nullif(F.regexp_extract(text, ACCOUNT_ID_PATTERN, 0), F.lit(""))


def count_account_ids(text: Column) -> Column:
    """Number of account ids in the text; 0 for NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(ACCOUNT_ID_PATTERN)), F.lit(0)).cast("int")


def mask_account_ids(text: Column) -> Column:
    """Replace every id by its first letter, three stars and its last two digits."""
    return F.regexp_replace(text, _MASKABLE_ID, "$1***$2")


def _quote(term: str) -> str:
    # Literal text inside a Java regular expression.
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def terms_pattern(terms: Iterable[str]) -> str | None:
    """One case-insensitive whole-word alternation, longest term first.

    Java tries alternatives in order, so putting longer terms first makes
    each match the longest term at its position.  Terms that differ only in
    case are one term.  Returns None when there are no terms.
    """
    unique: dict[str, str] = {}
    for t in terms:
        if t is not None and t != "":
            unique.setdefault(t.lower(), t)
    if not unique:
        return None
    ordered = sorted(unique.values(), key=lambda t: (-len(t), t.lower()))
    alternation = "|".join(_quote(t) for t in ordered)
    return rf"(?iu)(?<![{_WORD}])(?:{alternation})(?![{_WORD}])"


def scrub_terms(text: Column, pattern: str | None) -> Column:
    """Replace each internal term (leftmost-longest, non-overlapping) by a placeholder."""
    if pattern is None:
        return text
    return F.regexp_replace(text, pattern, F.lit(TERM_PLACEHOLDER.replace("$", "\\$")))


def count_terms(text: Column, pattern: str | None) -> Column:
    """Number of term matches ``scrub_terms`` would replace; 0 for NULL text."""
    if pattern is None:
        return F.lit(0)
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("int")


def redact(text: Column, pattern: str | None) -> Column:
    """The egress filter: scrub internal terms, then mask account ids."""
    return mask_account_ids(scrub_terms(text, pattern))
