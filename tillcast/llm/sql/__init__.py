"""Independent reference implementations of selected corpus queries in DuckDB SQL."""

from importlib import resources

_SQL_DIR = resources.files(__name__)

BENCHMARK_CONTAMINATION = (_SQL_DIR / "benchmark_contamination.sql").read_text()
REPEATED_PASSAGES = (_SQL_DIR / "repeated_passages.sql").read_text()
PHRASE_COLLOCATIONS = (_SQL_DIR / "phrase_collocations.sql").read_text()
