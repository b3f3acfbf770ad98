"""Readers, adapters and sinks."""

from vigilo.sources.tables import (
    MATCH_COLUMNS, Tables, alias_lookup, clean_sites, current_matches, latest_versions, with_title_name,
)

__all__ = ["MATCH_COLUMNS", "Tables", "alias_lookup", "clean_sites", "current_matches", "latest_versions",
           "with_title_name"]
