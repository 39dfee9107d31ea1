"""Joins between the fact and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_visa(fact: DataFrame, visa: DataFrame, how: str = "left") -> DataFrame:
    """Attach visa details to arrivals on immigration_id = visa_id.

    Both sides are fact-sized, so there is no broadcast hint: the join shuffles
    both sides by id, and adaptive execution splits a skewed id.
    """
    return fact.join(visa, fact["immigration_id"] == visa["visa_id"], how)


def fact_without_visa(fact: DataFrame, visa: DataFrame, key: str = "immigration_id") -> DataFrame:
    """Fact rows, or rows to build them from, whose id in `key` has no visa row."""
    return fact.join(visa, fact[key] == visa["visa_id"], "left_anti")


def visa_without_fact(fact: DataFrame, visa: DataFrame) -> DataFrame:
    """Visa rows whose id has no fact row."""
    return visa.join(fact, visa["visa_id"] == fact["immigration_id"], "left_anti")


def null_safe_anti_join(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of `new` equal (NULLs equal) to no row of `stored` on all columns."""
    cond = None
    for c in new.columns:
        term = new[c].eqNullSafe(stored[c])
        cond = term if cond is None else cond & term
    return new.join(stored, cond, "left_anti")


def with_port_city(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Fact rows with port_city and port_state_code from resolved ports; the row
    count is kept (ports hold one row per code)."""
    p = ports.select(
        ports["city_code"].alias("_pc"),
        ports["city"].alias("port_city"),
        ports["state_code"].alias("port_state_code"),
    )
    return fact.join(p, fact["city_code"] == p["_pc"], "left").drop("_pc")


def join_temperature(located: DataFrame, normals: DataFrame) -> DataFrame:
    """Attach mean_temp and n_sites of the port city's normals for the fact month.

    `located` carries port_city and month; `normals` holds one row per (_city,
    _month) for one country, so no fact row is repeated.
    """
    cond = (located["port_city"] == normals["_city"]) & (located["month"] == normals["_month"])
    return located.join(normals, cond, "left").drop("_city", "_month")


def join_demographics(located: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the demographic profile of the port's city and state.

    `profiles` holds one row per (_city, _state), so no fact row is repeated.
    """
    cond = (located["port_city"] == profiles["_city"]) & (located["port_state_code"] == profiles["_state"])
    return located.join(profiles, cond, "left").drop("_city", "_state")
