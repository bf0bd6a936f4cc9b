"""Reference SQL implementations of the named queries, in DuckDB's dialect.

They are written for clarity rather than speed and share no code with the Spark plans, so tests can
compare the two. Each ``sql/<name>.sql`` file is located next to its query's code and may depend on others:

- A ``-- uses: a, b`` line prepends those statements as common table expressions.
- ``{a}`` inlines all of ``a``, so it reads any source table that the enclosing query redefines.
- ``{a given b, c}`` does the same, but expects the enclosing query to define ``b`` and ``c``.
"""

import re
from pathlib import Path


class SqlStatements:
    """Loads SQL statements from this package and any extra folders for lookup, as in ``statements["total_income"]``."""

    def __init__(self, *folders: Path):
        paths = (
            path
            for folder in (Path(__file__).parent, *folders)
            for path in folder.rglob("*.sql")
        )
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        return self._compose(name, given=None)

    def _compose(self, name: str, given: str | None) -> str:
        dependencies = [
            dep
            for dep in dict.fromkeys(self._uses(name))
            if dep not in (given or "").split(", ")
        ]
        ctes = ",\n".join(f"{dep} AS (\n{self._texts[dep]})" for dep in dependencies)
        sql = (
            f"WITH {ctes}\nSELECT * FROM (\n{self._texts[name]})"
            if dependencies
            else self._texts[name]
        )
        return re.sub(
            r"\{([a-z_]+)(?: given ([a-z_, ]+))?\}",
            lambda match: self._compose(*match.groups()),
            sql,
        )

    def _uses(self, name: str) -> list[str]:
        """Return a statement's transitive dependencies in topological order, possibly with duplicates."""
        lines = re.findall(r"^-- uses: (.+)$", self._texts[name], re.MULTILINE)
        return [
            dep
            for line in lines
            for direct_dep in line.split(", ")
            for dep in (*self._uses(direct_dep), direct_dep)
        ]
