"""Place and bounding-box rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BBOX_SEPARATOR = ", "


def geo_bbox(places: Column) -> Column:
    """Bounding box of the first included place as text; later places are never tried.

    Null when the list is null or empty or the first place, its geo or its bbox is
    null.  Numbers are written in Java's shortest round-trip form ('-73.0',
    '5.0E-4'), a null member as 'null', and an empty box gives ''.
    """
    bbox = F.get(places, 0).getField("geo").getField("bbox")
    return F.array_join(bbox.cast("array<string>"), BBOX_SEPARATOR, "null")


def bbox_cell(geo_bbox_text: Column) -> Column:
    """One-degree grid cell (lon, lat) of the centre of a 'w, s, e, n' box, or null.

    The text must split into exactly four parts that all read as finite numbers, and the
    cell's numbers must fit an int.
    """
    parts = F.split(geo_bbox_text, BBOX_SEPARATOR, -1)
    nums = F.transform(parts, lambda p: p.try_cast("double"))
    ok = (
        (F.size(parts) == 4)
        & F.forall(nums, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    )
    lon = F.floor((F.get(nums, 0) + F.get(nums, 2)) / 2).try_cast("int")
    lat = F.floor((F.get(nums, 1) + F.get(nums, 3)) / 2).try_cast("int")
    return F.when(
        ok & lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("cell_lon"), lat.alias("cell_lat"))
    )
