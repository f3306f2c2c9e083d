"""Parsing, validation and dot products for numeric vectors.

A vector is serialized as dense, ``[a,b]``, or sparse, ``(size,[indices],[values])``. A labeled point is
``(label,vector)`` or ``label,a b``. Spaces are allowed around numbers, commas and brackets.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of up to this many terms are unrolled so that Spark can use code generation.
MAX_UNROLLED_TERMS = 64

# Possessive quantifiers prevent a stack overflow in the regex engine on long vectors.
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_DENSE = rf"\[ *(?:{_NUMBER} *(?:, *{_NUMBER} *)*+)?+\]"
_SPARSE = rf"\( *\d+ *, *\[ *(?:\d+ *(?:, *\d+ *)*+)?+\] *, *{_DENSE} *\)"


@dataclass(frozen=True)
class VectorFormat:
    """Regex patterns for lines containing a dense or a sparse vector."""

    dense: str
    sparse: str

    def read(self, text: Column) -> Column:
        """Parse a line into a struct of all its ``numbers`` and its ``index_count`` (sparse only); null if malformed."""
        index_count = F.regexp_count(
            F.regexp_extract(text, r"\[(.*?)\]", 1), F.lit(r"\d+")
        )
        numbers = (
            F.regexp_extract_all(text, F.lit(r"[0-9.eE+-]+"), 0)
            .cast("array<double>")
            .alias("numbers")
        )
        return F.when(
            text.rlike(rf"\A *(?:{self.dense}) *\z"),
            F.struct(numbers, F.lit(None).alias("index_count")),
        ).when(
            text.rlike(rf"\A *(?:{self.sparse}) *\z"),
            F.struct(numbers, index_count.alias("index_count")),
        )


VECTOR = VectorFormat(_DENSE, _SPARSE)
LABELED_POINT = VectorFormat(
    dense=rf"{_NUMBER} *, *{_NUMBER}(?: +{_NUMBER})*+|\( *{_NUMBER} *, *{_DENSE} *\)",
    sparse=rf"\( *{_NUMBER} *, *{_SPARSE} *\)",
)


def expand_sparse(numbers: Column, index_count: Column, size: int) -> Column:
    """Convert a sparse vector flattened as ``size, *indices, *values`` to a dense array, or null if invalid."""
    indices = F.slice(numbers, 2, index_count)
    values = F.slice(numbers, index_count + 2, index_count)
    all_indices = F.sequence(F.lit(0), F.lit(size - 1)).cast("array<double>")
    # array_intersect keeps the order of all_indices, so this holds only for strictly increasing, in-bounds indices.
    has_valid_indices = F.array_intersect(all_indices, indices) == indices
    is_valid = (
        (numbers[0] == size)
        & (F.size(numbers) == 1 + 2 * index_count)
        & has_valid_indices
    )
    entries = F.map_from_arrays(indices, values)
    return F.when(
        is_valid,
        F.transform(
            all_indices, lambda i: F.coalesce(F.try_element_at(entries, i), F.lit(0.0))
        ),
    )


def is_finite(number: Column) -> Column:
    """Return whether a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def is_complete(features: Column, size: int) -> Column:
    """Return whether an array has exactly ``size`` values, all non-null and finite. Never returns null."""
    # array_contains returns null rather than false when there is no match and the array contains a null.
    no_missing_values = ~F.array_contains(features, math.nan)
    all_finite = is_finite(F.array_min(features)) & is_finite(F.array_max(features))
    return ((F.size(features) == size) & no_missing_values & all_finite).eqNullSafe(
        True
    )


def dot(features: Column, weights: Column, size: int) -> Column:
    """Compute the dot product of two arrays of length ``size``."""
    if size > MAX_UNROLLED_TERMS:
        terms = F.zip_with(features, weights, lambda feature, weight: feature * weight)
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return reduce(add, (F.get(features, i) * F.get(weights, i) for i in range(size)))
