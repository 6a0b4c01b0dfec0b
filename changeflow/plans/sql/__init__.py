"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named after the landed
tables. Each file is named for the job whose result it computes; tests compare the two. ``{name}`` stands
for another file's query; those in ``shared`` are only used that way."""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    texts = {file.stem: file.read_text(encoding="utf-8") for file in sorted(_DIR.rglob("*.sql"))}

    def full(text: str) -> str:
        return re.sub(r"\{([a-z_]+)\}", lambda found: full(texts[found[1]]), text)

    return {file.stem: full(texts[file.stem]) for file in sorted(_DIR.glob("*.sql"))}
