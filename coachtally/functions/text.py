"""Text normalization for matching manually entered names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no SQL function for Unicode normalization, but it bundles ICU for collation support.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _normalize(text: Column, method: str) -> Column:
    normalized = F.java_method(
        F.lit(_ICU_NORMALIZER), F.lit(method), text, F.lit(False)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(has_non_ascii, normalized).otherwise(text)


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC, composing letters and accents into single code points."""
    return _normalize(text, "compose")


def strip_accents(text: Column) -> Column:
    """Remove combining marks from both decomposed and precomposed characters."""
    return F.regexp_replace(_normalize(text, "decompose"), r"\p{M}", "")


def squeezed(text: Column) -> Column:
    """Lowercase the text and remove spaces."""
    return F.replace(F.lower(text), F.lit(" "))


def person_key(name: Column) -> Column:
    """Normalize a name to an alphanumeric key, given name first. Return null if it is empty.

    "Family, Given" and "Given Family" produce the same key. Case, accents, punctuation and notes
    in parentheses are ignored.
    """
    without_notes = F.regexp_replace(strip_accents(name), r"\([^)]*+\)?", " ")
    given_name_first = F.regexp_replace(without_notes, r"(?s)\A([^,]*+),(.*)", "$2 $1")
    alphanumeric = F.regexp_replace(F.lower(given_name_first), r"[^\p{L}\p{N}]", "")
    return F.nullif(alphanumeric, F.lit(""))
