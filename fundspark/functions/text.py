"""Text normalisation that matches Python's ``str.strip`` and ``str.title``.

Spark's ``trim`` only removes spaces and its ``initcap`` only restarts a word
after a space, so both are rebuilt here from built-in functions. The common
cases avoid regular expressions, which would take most of a cleaning job's time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters that Unicode counts as white space.
_SPACES = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# Split point after every character that is not a letter.
_AFTER_NON_LETTER = r"(?<=\P{L})"

_LETTERS = r"^[A-Za-z]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included; null stays null."""
    text = _col(c)
    # Looking for each end among all kinds of white space takes long, and few texts have any.
    bare = F.substring(text, 1, 1).between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(bare, text).otherwise(F.trim(text, F.lit(_SPACES)))


def upper_strip(c: Column | str) -> Column:
    """Strip, then upper-case."""
    return F.upper(strip(c))


def title_case(c: Column | str) -> Column:
    """Strip, then title-case: every run of letters starts upper case and
    continues lower case, restarting after any non-letter (``lump-sum`` ->
    ``Lump-Sum``, `` sip`` -> ``Sip``)."""
    text = _col(c)
    pieces = F.split(strip(text), _AFTER_NON_LETTER)
    restarted = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    # One word of plain letters needs no search for places to start again.
    return F.when(text.rlike(_LETTERS), F.initcap(text)).otherwise(restarted)
