"""Reference SQL shipped beside the jobs.

For each job whose result can be stated in plain SQL over the landed tables
there is a ``.sql`` file here computing the same rows; tests run it in DuckDB
and compare.  A file whose first line is ``-- uses: a, b`` reads the named
statements as views; ``reference_sql`` inlines them as common table
expressions so that every returned statement stands alone.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$")


def _text(name: str) -> str:
    return resources.files("starforge.plans").joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    m = _USES.match(first)
    return [u.strip() for u in m.group(1).split(",")] if m else []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _definitions(name: str, seen: dict[str, str]) -> None:
    text = _text(name)
    for dep in _uses(text):
        if dep not in seen:
            _definitions(dep, seen)
            seen[dep] = _body(_text(dep))


def _inline(name: str) -> str:
    text = _text(name)
    deps = _uses(text)
    body = _body(text)
    if not deps:
        return body
    seen: dict[str, str] = {}
    _definitions(name, seen)
    ctes = ",\n".join(f"{n} AS (\n{seen[n]}\n)" for n in seen)
    if re.match(r"(?is)^with\s", body):
        return "WITH " + ctes + ",\n" + re.sub(r"(?is)^with\s", "", body, count=1)
    return "WITH " + ctes + "\n" + body


def reference_sql(name: str) -> str:
    """The standalone SQL text of ``{name}.sql``."""
    return _inline(name)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("starforge.plans").iterdir() if p.name.endswith(".sql"))
