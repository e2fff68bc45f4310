"""Column expressions for the paths and sizes of landed files."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import ColumnOrName

# Unit conversion factors. MIB_PER_KIB is 1/1024 rounded to nine decimal places to match the landing logs.
KIB_PER_BYTE = Decimal(1) / 1024
MIB_PER_KIB = Decimal("0.000976563")


def parent_folder(path: ColumnOrName) -> Column:
    """The name before the last ``/``: ``Socios`` for ``/RAW/Socios/`` and ``/RAW/Socios/a.zip``."""
    return F.when(
        F.contains(path, F.lit("/")),
        F.substring_index(F.substring_index(path, "/", -2), "/", 1),
    )


def format_file_size(size_bytes: ColumnOrName) -> Column:
    """Format a byte count as a human-readable size, such as ``0.12 KiB`` or ``31.99 MiB``. Null is treated as 0.

    Uses decimal arithmetic so that half-even rounding is exact.
    """
    size = F.coalesce(size_bytes, F.lit(0)).cast("decimal(19,0)")
    kib = size * F.lit(KIB_PER_BYTE)
    mib = size * F.lit(KIB_PER_BYTE * MIB_PER_KIB)

    def format_with_unit(amount: Column, unit: str) -> Column:
        return F.concat(F.bround(amount, 2).cast("string"), F.lit(f" {unit}"))

    return F.when(mib > 1, format_with_unit(mib, "MiB")).otherwise(
        format_with_unit(kib, "KiB")
    )
