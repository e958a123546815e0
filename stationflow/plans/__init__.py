"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the recorded tables as ``<name>.parquet``.  Jobs that
stream or write keep their checkpoints and outputs under the session's
shared work folder (``spark.checkpoint.dir``).
"""

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _compose(text: str, fragments: dict[str, str]) -> str:
    """Prefix a statement with the shared definitions its ``-- with:`` line names."""
    lines = text.splitlines()
    uses = [ln.split(":", 1)[1] for ln in lines if ln.startswith("-- with:")]
    if not uses:
        return text
    names = [n.strip() for n in uses[0].split(",")]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    shared = "\n".join(fragments[n] for n in names)
    return f"WITH {shared}\n{body}\n"


def expected_sql() -> dict[str, str]:
    """SQL statements (DuckDB dialect, over views named after the recorded
    tables) that state what some jobs return; the ``<job>.sql`` files sit
    beside the jobs and serve as independent checks.  Files starting with
    ``_`` hold shared definitions that statements name on a ``-- with:``
    line."""
    texts, fragments = {}, {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                body = fh.read()
            if name.startswith("_"):
                fragments[name[:-4]] = "\n".join(
                    ln for ln in body.splitlines() if not ln.startswith("--")).strip()
            else:
                texts[name[:-4]] = body
    return {name: _compose(text, fragments) for name, text in texts.items()}
