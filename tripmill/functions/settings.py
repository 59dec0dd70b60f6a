"""Column expressions for batch settings, stored as arrays of (``setting``, ``chosen``) structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    get,
    reverse,
    struct,
    transform,
)


def effective_settings(settings: Column) -> Column:
    """Drop entries with a null key or value and reverse the array so the latest comes first.

    The other functions in this module expect this form. Later entries override earlier ones for
    the same setting, so a lookup can stop at the first match.
    """
    return F.filter(
        reverse(settings),
        lambda entry: entry["setting"].isNotNull() & entry["chosen"].isNotNull(),
    )


def get_setting_value(settings: Column, key: Column | str) -> Column:
    """Look up ``key`` in an ``effective_settings`` array, returning null if it is absent."""
    position = array_position(settings["setting"], key).cast("int")
    return get(settings, position - 1)["chosen"]


def diff_settings(old: Column, new: Column) -> Column:
    """Return a (``setting``, ``old_value``, ``new_value``) struct for each setting that differs.

    A value is null if the setting is missing on that side. The result is null if either input is.
    """

    def build_diff_entry(key: Column) -> Column:
        return struct(
            key.alias("setting"),
            get_setting_value(old, key).alias("old_value"),
            get_setting_value(new, key).alias("new_value"),
        )

    return F.filter(
        transform(array_union(old["setting"], new["setting"]), build_diff_entry),
        lambda entry: ~entry["old_value"].eqNullSafe(entry["new_value"]),
    )
