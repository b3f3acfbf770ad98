"""Column expressions and report periods shared by all reports (built-in Spark functions only)."""

from vigilo.functions import columns, periods

__all__ = ["columns", "periods"]
