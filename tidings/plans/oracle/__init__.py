r"""DuckDB statements of what some jobs return, used as test oracles.

Each ``<job>.sql`` file states one job's result over views named after the
input tables. Files starting with ``_`` are shared fragments: lists of common
table expressions (the article chain, message routing, page parsing). A job
file names the fragments it builds on in a ``-- uses:`` line (the article
chain by default); the loader joins them into one ``WITH`` clause. DuckDB
differs from Spark in a few places the statements work around: its ``\s``
omits the vertical tab, so white space is spelled out, and its ``concat``
skips nulls, so ``||`` joins text.
"""

from __future__ import annotations

import re
from importlib import resources

DEFAULT_FRAGMENTS = ("_chain",)


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The full statement for job ``name``."""
    body = _read(name)
    if "-- standalone" in body:
        return body
    match = re.search(r"^-- uses:(.*)$", body, re.M)
    fragments = match.group(1).split() if match else list(DEFAULT_FRAGMENTS)
    ctes = ",\n".join(_read(f).rstrip() for f in fragments)
    return f"WITH\n{ctes}\n{body}"


def load_all() -> dict[str, str]:
    names = [e.name[:-4] for e in resources.files(__name__).iterdir() if e.name.endswith(".sql")]
    return {name: load(name) for name in sorted(names) if not name.startswith("_")}
