"""DuckDB reference queries that define expected job output independently of the Spark code.

Each query is stored as `sql/<name>.sql` next to its job and reads the input tables as views of the
same name. An `{{other}}` placeholder expands to the contents of `other.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_expected_sql(match[1])}\n", template
    )
