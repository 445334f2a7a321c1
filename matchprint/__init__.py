"""Match-history analytics and copy detection on Apache Spark."""

from matchprint.functions.winnowing import Winnowing
from matchprint.operators.matches.league import League
from matchprint.session import build_session
from matchprint.sources.stored import StoredTable

__all__ = ["League", "StoredTable", "Winnowing", "build_session"]
__version__ = "0.2.0"
