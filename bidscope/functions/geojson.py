"""Business-area names from stored reverse-geocoder replies.

A reply looks like ``{status, info, regeocode: {addressComponent: {businessAreas:
[{name, id, location}, …]}}}``. The body is parsed once into a variant and read
with path lookups, so mixed arrays (``[[], {"name": "A"}]``) keep their objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AREAS_PATH = "$.regeocode.addressComponent.businessAreas"


def reply_area_names(body: Column) -> Column:
    """The string names of the object elements of the reply's business areas, in order.

    Elements that are not objects, objects without a string name and empty names are
    skipped. The result is ``[]`` for invalid JSON, a status that is missing, 0 or not
    an integer (a numeric string counts as its number), or a missing or mistyped level.
    """
    v = F.try_parse_json(body)
    status = F.try_variant_get(v, "$.status", "string")
    status_ok = F.coalesce(
        status.rlike(r"\A[+-]?[0-9]+\z") & (status.try_cast("decimal(38,0)") != 0), F.lit(False)
    )
    elements = F.try_variant_get(v, AREAS_PATH, "array<variant>")
    names = F.transform(
        elements,
        lambda e: F.when(
            F.schema_of_variant(e).startswith("OBJECT")
            & (F.schema_of_variant(F.try_variant_get(e, "$.name", "variant")) == "STRING"),
            F.try_variant_get(e, "$.name", "string"),
        ),
    )
    kept = F.filter(names, lambda n: n.isNotNull() & (n != ""))
    return F.when(status_ok, F.coalesce(kept, F.array().cast("array<string>"))).otherwise(
        F.array().cast("array<string>")
    )
