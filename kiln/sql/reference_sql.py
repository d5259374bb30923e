"""Loading the reference SQL files that sit beside this module.

``layers`` defines the cleansed tables, the dimensions and the fact once. A query names
what it needs of them, and gets these definitions put in front of it.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
LAYERS = {p.stem: p.read_text().rstrip() for p in sorted((HERE / "layers").glob("*.sql"))}


def whole_query(query: str) -> str:
    """``query`` with the layer definitions that it names, directly or not."""
    needed: dict[str, str] = {}

    def define(text: str) -> None:
        for name, body in LAYERS.items():
            if name not in needed and re.search(rf"\b{name}\b", text):
                define(body)
                needed[name] = f"{name} AS (\n{body})"

    own = re.sub(r"(?m)^--.*\n", "", query)
    define(own)
    if not needed:
        return query
    starts_with = re.match(r"\s*WITH\s", own)
    return "WITH " + ",\n".join(needed.values()) + (",\n" + own[starts_with.end() :] if starts_with else "\n" + own)


def load_folder(folder: Path) -> dict[str, str]:
    """Job name -> reference SQL text, for every ``.sql`` file in ``folder``."""
    return {p.stem: whole_query(p.read_text()) for p in sorted(folder.glob("*.sql"))}


def all_sql() -> dict[str, str]:
    """Job name -> reference SQL text, for every ``.sql`` file here."""
    return load_folder(HERE)
