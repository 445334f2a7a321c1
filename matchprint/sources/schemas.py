"""Schemas of the three match files, with columns in file order."""

from collections.abc import Iterable

PLAYER_FILE = "player.csv"
MATCH_FILE = "match.csv"
RESULT_FILE = "player_result.csv"

COLUMNS_BY_FILE = {
    PLAYER_FILE: {"player_id": "bigint", "name": "string"},
    MATCH_FILE: {
        "match_id": "bigint",
        "duration_sec": "int",
        "radiant_kills": "int",
        "dire_kills": "int",
        "radiant_won": "boolean",
        "finished_at": "timestamp",
    },
    RESULT_FILE: {
        "player_id": "bigint",
        "gold": "int",
        "kill": "int",
        "death": "int",
        "assist": "int",
        "match_id": "bigint",
        "is_radiant": "boolean",
        "pos": "int",
    },
}


def build_schema_ddl(file_name: str, header: Iterable[str]) -> str:
    """Build a DDL schema string from a match file's header. Unknown columns default to string."""
    column_types = COLUMNS_BY_FILE[file_name]
    return ", ".join(
        f"`{name.replace('`', '``')}` {column_types.get(name.lower(), 'string')}"
        for name in header
    )
