"""Text cleaning for names, e-mail addresses and city/state values."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two capital ASCII letters that end the city text right after a slash.
STATE_SUFFIX_PATTERN = r"/([A-Z]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(name: Column | str) -> Column:
    """Upper-cases the first character of each space-separated word and
    lower-cases the rest. Spaces are kept as they are (no trimming)."""
    return F.initcap(_col(name))


def normalize_email(email: Column | str) -> Column:
    """Lower-cases the whole address; no trimming or validation."""
    return F.lower(_col(email))


def email_key(email: Column | str) -> Column:
    """Case-insensitive identity of an address: lower-cased, spaces kept."""
    return F.lower(_col(email))


def extract_state(cidade: Column | str) -> Column:
    """The state code ending a ``City/UF`` text, ``''`` when there is none,
    NULL when the city is NULL. Codes are not checked against real states."""
    return F.regexp_extract(_col(cidade), STATE_SUFFIX_PATTERN, 1)


# Precomposed accented letters of Portuguese and their plain forms, in order.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
PLAIN = "aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC"


def city_key(cidade: Column | str) -> Column:
    """A loose identity of a city text: combining marks (decomposed accents)
    removed, precomposed accents replaced, lower-cased, runs of spaces
    collapsed and trimmed, and ``' / '`` or ``' - '`` before a state code
    written as ``'/'``."""
    c = F.regexp_replace(_col(cidade), r"\p{M}", "")
    c = F.lower(F.translate(c, ACCENTED, PLAIN))
    c = F.trim(F.regexp_replace(c, r"\s+", " "))
    return F.regexp_replace(c, r"\s*[/-]\s*([a-z]{2})$", "/$1")


@cache
def _plain_letters() -> tuple[str, str]:
    """All characters that canonical decomposition turns into one character and
    non-spacing marks, and these single characters, in the same order."""
    found = {}
    for char in map(chr, (*range(0x80, 0xD800), *range(0xE000, 0x30000))):
        plain = "".join(c for c in unicodedata.normalize("NFD", char) if unicodedata.category(c) != "Mn")
        if len(plain) == 1 and plain != char:
            found[char] = plain
    return "".join(found), "".join(found.values())


def city_identity(cidade: Column | str) -> Column:
    """What all spellings of a city have in common: the text in lower case without
    accents and white space, with a hyphen before a final state code read as
    a slash. The same city with and without its state stays apart."""
    c = F.translate(F.lower(_col(cidade)), *_plain_letters())
    return F.regexp_replace(F.regexp_replace(c, r"(?U)[\p{Mn}\s]+", ""), r"-([a-z]{2})\z", "/$1")


def person_key(nome: Column | str) -> Column:
    """What is compared of a name: lower case without accents, runs of white space read
    as one space, none around it."""
    c = F.regexp_replace(F.translate(F.lower(_col(nome)), *_plain_letters()), r"\p{Mn}+", "")
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def address_key(email: Column | str) -> Column:
    """Identity of an address across feeds: lower-cased, without surrounding white
    space; NULL where nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(_col(email)), r"(?U)\A\s+|\s+\z", ""), F.lit(""))
