"""Schemas and type conversion rules for the reference implementations."""

import re
from datetime import date

SALE = {
    "id_marca": int,
    "marca": str,
    "id_linha": int,
    "linha": str,
    "data_venda": date,
    "qtd_venda": int,
}
SHOW = {"id": str, "name": str, "description": str, "total_episodes": int}
EPISODE = {
    "id": str,
    "name": str,
    "description": str,
    "release_date": date,
    "duration_ms": int,
    "language": str,
    "explicit": bool,
    "type": str,
}


def typed(text: str | None, kind: type) -> object:
    """Parse ``text`` as type ``kind``, returning None if it is missing or invalid."""
    if text is None or kind is str:
        return text
    if kind is bool:
        return {"true": True, "false": False}.get(text.lower())
    if kind is int:
        return (
            int(text.partition(".")[0])
            if re.fullmatch(r"-?[0-9]{1,18}(\.0+)?", text)
            else None
        )
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def group_by(rows, key) -> dict:
    """Group rows into lists by ``key(row)``."""
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups
