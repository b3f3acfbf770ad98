"""Composable DataFrame operators: ranking, units, time windows, table maintenance, aggregates."""
