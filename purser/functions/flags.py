"""Binary indicator features and small static lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def membership_flags(
    value: Column, groups: Mapping[str, Sequence]
) -> dict[str, Column]:
    """Return one flag per named group, set when the value exactly matches one of its members."""
    return {name: flag(value.isin(*members)) for name, members in groups.items()}


def range_flags(
    value: Column, ranges: Mapping[str, tuple[float, float]]
) -> dict[str, Column]:
    """Return one flag per named range, set when the value is within its inclusive bounds."""
    return {
        name: flag(value.between(low, high)) for name, (low, high) in ranges.items()
    }


def translate(key: Column, mapping: Mapping) -> Column:
    """Look up the key in a literal map, returning null if absent. The key is evaluated once."""
    if not mapping:
        return F.lit(None)
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map, key)


def switch(key: Column, branches: Mapping[str, Column]) -> Column:
    """Return the branch matching the key, or null. Only the matching branch is evaluated."""
    return F.coalesce(
        *(F.when(key == name, branch) for name, branch in branches.items())
    )
