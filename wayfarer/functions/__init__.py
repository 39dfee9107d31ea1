"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from wayfarer.functions.dates import expiry_date, sas_date
from wayfarer.functions.keys import surrogate_key
from wayfarer.functions.numbers import whole_number

__all__ = ["expiry_date", "sas_date", "surrogate_key", "whole_number"]
