"""Finance reporting on Spark: governed monthly views, variance bridges, data quality checks and ETL jobs."""

from closebook.operators.security import User
from closebook.settings import Settings, Slicers, Thresholds
from closebook.sources.warehouse import Warehouse

__all__ = ["Settings", "Slicers", "Thresholds", "User", "Warehouse"]
