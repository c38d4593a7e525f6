"""Product keys and the spend-band feature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Left-closed spend band cuts; band 0 is below the first cut, band 14 at or above the last.
SPEND_BAND_CUTS = [0, 20, 40, 70, 100, 150, 200, 250, 270, 300, 325, 350, 500, 1000]

# Band labels in band order 0..14, spelled as the study spells them.
SPEND_BAND_NAMES = ["minus", "very low", "low", "middle-low", "middle", "middle-high", "almost",
                    "high", "higgh", "hiigh", "veeery high", "very high", "very hiigh",
                    "super high", "epic high"]


def base_product(product_id: Column | str, service_codes: list[str] | None = None) -> Column:
    """First five characters of a product id (variant letters merge); service codes stay whole."""
    col = F.col(product_id) if isinstance(product_id, str) else product_id
    base = F.substring(col, 1, 5)
    if service_codes:
        return F.when(col.isin(service_codes), col).otherwise(base)
    return base


def spend_band(x: Column | str, cuts: list[float] = SPEND_BAND_CUTS) -> Column:
    """Index of the left-closed band holding x; NULL stays NULL."""
    col = F.col(x) if isinstance(x, str) else x
    band = F.lit(0)
    for i, cut in enumerate(cuts):
        band = F.when(col >= F.lit(float(cut)), F.lit(i + 1)).otherwise(band)
    return F.when(col.isNull(), F.lit(None).cast("int")).otherwise(band.cast("int"))


def spend_band_name(band: Column | str, names: list[str] = SPEND_BAND_NAMES) -> Column:
    col = F.col(band) if isinstance(band, str) else band
    return F.element_at(F.array(*[F.lit(n) for n in names]), col + 1)
