"""Dates held as SAS day numbers and admitted-until text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of SAS day numbers.
SAS_EPOCH = dt.date(1960, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_date(days) -> Column:
    """Date from a SAS day number (days since 1960-01-01); NULL stays NULL."""
    return F.date_add(F.lit(SAS_EPOCH), _col(days).cast("int"))


def expiry_date(text, fmt: str = "MMddyyyy") -> Column:
    """Date from admitted-until text of exactly eight digits forming a real date.

    'D/S' (duration of status), '99999999', impossible dates such as '02302016'
    and NULL all give NULL instead of failing the job.
    """
    c = _col(text)
    digits = len(fmt)
    return F.when(
        c.rlike(f"^[0-9]{{{digits}}}$"), F.try_to_date(c, fmt)
    )
