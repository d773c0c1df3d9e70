"""Log-folder analytics on PySpark."""

from logmill.session import build_session
from logmill.sources.scope import Scope
from logmill.sources.table import LogTable
from logmill.storage.tables import StoredTable

__all__ = ["LogTable", "Scope", "StoredTable", "build_session"]
