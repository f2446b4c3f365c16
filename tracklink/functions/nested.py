"""Column functions over nested values: joined arrays, flattened objects, defaults, first elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_SEPARATOR = ", "
OBJECT_SEPARATOR = "; "


def join_array(arr: Column, field: str | None = None, missing: str | None = None, empty: str | None = "") -> Column:
    """Join array elements (or one field of each) with ', '.

    A missing element or field becomes ``missing`` when given (else it is skipped); a NULL or absent
    array gives ``empty``.
    """
    if field is not None:
        values = F.transform(arr, lambda x: x.getField(field))
    else:
        values = arr
    if missing is not None:
        values = F.transform(values, lambda x: F.coalesce(x, F.lit(missing)))
    joined = F.array_join(values, ITEM_SEPARATOR)
    return joined if empty is None else F.coalesce(joined, F.lit(empty))


def join_objects(arr: Column) -> Column:
    """Join an array of objects held as compact JSON text with '; '; '' when the array is empty, absent or NULL."""
    return F.coalesce(F.array_join(arr, OBJECT_SEPARATOR), F.lit(""))


def join_map(m: Column) -> Column:
    """Write an object as 'key: value' pairs joined with ', ', in its key order."""
    return F.array_join(F.transform(F.map_entries(m), lambda e: F.concat(e["key"], F.lit(": "), e["value"])),
                        ITEM_SEPARATOR)


def with_default(col: Column, default) -> Column:
    """The value, or ``default`` when it is absent or NULL."""
    return F.coalesce(col, F.lit(default))


def first_element(arr: Column) -> Column:
    """First element of an array; NULL for an empty or NULL array (no out-of-range error)."""
    return F.get(arr, 0)
