"""Implicit rating weight of one event."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights by event type; any other text, null included, gets DEFAULT_WEIGHT.
VIEW_WEIGHT = 0.3
ADDTOCART_WEIGHT = 0.7
DEFAULT_WEIGHT = 1.0

# Exact decimal type used to add weights up, so sums do not depend on order.
WEIGHT_DECIMAL = "decimal(20,10)"


def event_weight(event: Column, view: float = VIEW_WEIGHT, addtocart: float = ADDTOCART_WEIGHT,
                 default: float = DEFAULT_WEIGHT) -> Column:
    """Weight of an event by its exact text: case and spaces matter."""
    return (F.when(event == F.lit("view"), F.lit(view))
            .when(event == F.lit("addtocart"), F.lit(addtocart))
            .otherwise(F.lit(default)).cast("double"))


def event_weight_exact(event: Column, view: float = VIEW_WEIGHT,
                       addtocart: float = ADDTOCART_WEIGHT,
                       default: float = DEFAULT_WEIGHT) -> Column:
    """The same weight as an exact decimal, for summing."""
    return event_weight(event, view, addtocart, default).cast(WEIGHT_DECIMAL)
