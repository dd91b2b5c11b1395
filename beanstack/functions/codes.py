"""Fixed code lists of the coffee catalogue."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F

# Coffee type codes and their names.
COFFEE_NAMES = {"Ara": "Arabica", "Rob": "Robusta", "Lib": "Liberica", "Exc": "Excelsa"}
# Roast codes and their names.
ROAST_NAMES = {"L": "Light", "M": "Medium", "D": "Dark"}
# Class codes of the coffee types for the classifier, and the basket item order.
COFFEE_CODES = {"Rob": 0, "Exc": 1, "Lib": 2, "Ara": 3}
# Type codes in the column order of the order-by-type matrix.
BASKET_TYPES = ("Ara", "Exc", "Lib", "Rob")


def decode(col: Column | str, mapping: dict) -> Column:
    """Look ``col`` up in a literal map; unknown values (any case) give null."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, c)
