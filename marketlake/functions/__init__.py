"""Column expressions shared by the jobs: calendar keys, changes, epochs."""

from marketlake.functions.calendar import date_key, hour_of_day, sunday_week_of_year
from marketlake.functions.numeric import percent_change

__all__ = ["date_key", "hour_of_day", "sunday_week_of_year", "percent_change"]
