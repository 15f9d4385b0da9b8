"""Readers of the landing tables: pages, catalogues, gazetteer, weather, legacy files."""
