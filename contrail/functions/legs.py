"""Array expressions over an aircraft's daily legs.

An itinerary is an array of leg structs sorted by departure time. The chain test and the
printed form work on the array inside the JVM, so batch and streaming share them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_chain(legs: Column) -> Column:
    """At least two legs, and every leg leaves from where the previous one landed."""
    n = F.size(legs)
    links = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                        lambda i: F.element_at(legs, i)["origin"] == F.element_at(legs, i - 1)["dest"])
    return (n > 1) & F.forall(links, lambda ok: ok)


def first_break(legs: Column) -> Column:
    """1-based position of the first leg not leaving from the previous leg's destination; 0 if none."""
    n = F.size(legs)
    broken = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                         lambda i: F.element_at(legs, i)["origin"] != F.element_at(legs, i - 1)["dest"])
    pos = F.array_position(broken, True)
    return F.when((n > 1) & (pos > 0), (pos + 1).cast("int")).otherwise(F.lit(0))


def chain_text(legs: Column) -> Column:
    """Each leg as 'origin dest delay ' (delay as a plain integer), concatenated in order."""
    return F.array_join(
        F.transform(legs, lambda x: F.concat(x["origin"], F.lit(" "), x["dest"], F.lit(" "),
                                             x["delay"].cast("string"), F.lit(" "))),
        "")


def chain_airports(legs: Column) -> Column:
    """Distinct airport codes a chain touches (origins and destinations)."""
    return F.array_distinct(F.concat(F.transform(legs, lambda x: x["origin"]),
                                     F.transform(legs, lambda x: x["dest"])))


def chain_links(legs: Column) -> Column:
    """Distinct directed (origin, dest) links a chain runs along."""
    return F.array_distinct(F.transform(
        legs, lambda x: F.struct(x["origin"].alias("origin"), x["dest"].alias("dest"))))


def order_distinct_legs(legs: Column, time_field: str = "dep_time") -> Column:
    """Legs sorted by (departure time, arrival order, ...); of equal departure times the first stays.

    The struct's first two fields must be the departure time and the arrival order.
    """
    ordered = F.array_sort(legs)
    return F.filter(ordered, lambda x, i: (i == 0) | (x[time_field] != F.get(ordered, i - 1)[time_field]))
