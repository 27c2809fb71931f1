"""DuckDB statements of what jobs return, over views named like the stored tables."""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).resolve().parent


def statement(name: str) -> str:
    """The statement in ``<name>.sql``. A name in braces stands for that statement's rows."""
    text = (FOLDER / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda found: f"(\n{statement(found[1])}\n)", text)


def statements() -> dict[str, str]:
    """All statements by name."""
    return {path.stem: statement(path.stem) for path in sorted(FOLDER.glob("*.sql"))}
