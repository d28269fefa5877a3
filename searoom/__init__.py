"""Detect close encounters between vessels in AIS position reports with Apache Spark."""

from searoom.config import Area, Cleaning, Period, Search, Thresholds

__all__ = ["Area", "Cleaning", "Period", "Search", "Thresholds"]
