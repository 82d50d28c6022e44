"""Reference SQL (DuckDB dialect) stating what the jobs return, one file per result.

A file may start with ``-- uses: a, b`` to build on shared CTE chains
(``cleaned_flights``, ``nearest_pairs``, ``scored_test``); its own text then
either continues the chain (starting with a comma) or is the final SELECT.
Views are expected under the input table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREFIXES = ("cleaned_flights", "nearest_pairs", "scored_test")


def _strip_with(text: str) -> str:
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    return body[len("WITH"):].strip() if body.upper().startswith("WITH") else body


def statement(name: str) -> str:
    """The complete statement for one result, with its shared CTE chains in front."""
    text = (_HERE / f"{name}.sql").read_text()
    lines = text.splitlines()
    uses: list[str] = []
    if lines and lines[0].startswith("-- uses:"):
        uses = [u.strip() for u in lines[0][len("-- uses:"):].split(",")]
        text = "\n".join(lines[1:])
    if not uses:
        return text.strip()
    ctes = ",\n".join(_strip_with((_HERE / f"{u}.sql").read_text()) for u in uses)
    own = text.strip()
    if own.startswith(","):
        return f"WITH {ctes}\n{own}"
    return f"WITH {ctes}\n{own}"


ORACLE_SQL = {
    path.stem: statement(path.stem)
    for path in sorted(_HERE.glob("*.sql"))
    if path.stem not in _PREFIXES
}
