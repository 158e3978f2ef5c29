"""Column name sanitization for features named after data values.

A level such as ``Friend, neighbour`` is awkward in a column name, and ``Working`` and ``working``
collide in Spark. Such features get a sanitized column name and keep the original in column metadata.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskloom.functions.columns import quoted

FEATURE_METADATA_KEY = "feature"


def clean_name(feature: str) -> str:
    """Replace everything but Unicode letters and numbers with an underscore."""
    return re.sub(r"\W", "_", feature)


def sanitize_names(
    features: Sequence[str], reserved: Collection[str] = ()
) -> list[str]:
    """Return one sanitized name per feature, case-insensitively unique and distinct from ``reserved``.

    Colliding names get numeric suffixes in code point order of their features, so the result does
    not depend on the input order.
    """
    names = [clean_name(feature) for feature in features]
    name_counts = Counter(name.lower() for name in [*names, *reserved])
    collisions = [
        position for position, name in enumerate(names) if name_counts[name.lower()] > 1
    ]
    for position in sorted(collisions, key=features.__getitem__):
        candidates = (f"{names[position]}_{suffix}" for suffix in itertools.count(1))
        names[position] = next(
            name for name in candidates if name.lower() not in name_counts
        )
        name_counts[names[position].lower()] += 1
    return names


def feature_column(sql: str, name: str, feature: str) -> Column:
    """Alias ``sql`` as ``name``. A different feature name is stored in metadata, which Parquet preserves."""
    if name == feature:
        return F.expr(f"{sql} AS {quoted(name)}")
    return F.expr(sql).alias(name, metadata={FEATURE_METADATA_KEY: feature})


def get_feature_name(field: StructField) -> str:
    """Return a column's original, unsanitized feature name."""
    return field.metadata.get(FEATURE_METADATA_KEY, field.name)
