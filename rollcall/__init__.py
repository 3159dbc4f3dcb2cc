"""Reporting on Spark for a service that links childcare centers, their staff and parents."""

from rollcall.settings import Settings
from rollcall.sources.tables import Tables

__all__ = ["Settings", "Tables"]
