"""Normalize whitespace and spelling variants in scraped text."""

from hashlib import blake2b
from itertools import accumulate
from operator import add

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Replace each Unicode whitespace character with an ASCII space."""
    return F.regexp_replace(text, r"(?U)\s", " ")


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name. Cheap enough to apply to every row."""
    return F.lower(F.trim(name))


def fold_name(name: Column) -> Column:
    """Lowercase a name, strip its accents and collapse its whitespace.

    Spark lacks Unicode decomposition, so this uses a pandas UDF. Apply it to distinct names only.
    """
    unaccented = F.regexp_replace(_lower_and_decompose(name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " "))


@F.pandas_udf(ArrayType(BinaryType()))
def edit_patterns(names: pd.Series) -> pd.Series:
    """Hash every split of a name into a prefix, at most one wildcard character, and a suffix.

    Two names share a pattern if and only if their edit distance is at most 1. Hashes are computed
    incrementally, so the cost is linear even if a whole page was scraped as the name.
    """

    def extend_digest(digest: bytes, character: str) -> bytes:
        return blake2b(digest + character.encode(), digest_size=len(digest)).digest()

    def build_patterns(name: str) -> list[bytes]:
        prefix_hashes = list(accumulate(name, extend_digest, initial=bytes(12)))
        suffix_hashes = list(
            accumulate(reversed(name), extend_digest, initial=bytes(12))
        )[::-1]
        return [
            *map(add, prefix_hashes, suffix_hashes),
            *map(add, prefix_hashes, suffix_hashes[1:]),
        ]

    return names.map(build_patterns)


@F.pandas_udf(StringType())
def _lower_and_decompose(names: pd.Series) -> pd.Series:
    return names.str.lower().str.normalize("NFD")
