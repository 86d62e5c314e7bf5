"""Column expressions shared by the jobs: exact ratios, display texts, JSON fields."""

from repolens.functions.numeric import half_up_ratio, percent_of
from repolens.functions.text import date_text, month_text, thousands_text

__all__ = ["half_up_ratio", "percent_of", "date_text", "month_text", "thousands_text"]
