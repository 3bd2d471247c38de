"""Readers: raw tables, landed bronze files and written silver tables."""

from tickerlake.sources.tables import read_table
from tickerlake.sources.page_store import scan_pages

__all__ = [
    "read_table",
    "scan_pages",
    
]
