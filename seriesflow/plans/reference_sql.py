"""DuckDB reference SQL for the jobs whose result SQL can state.

Each ``sql/NAME.sql`` computes what the job NAME returns, over the input
tables registered as views under their names.  Files for shared building
blocks (parsed corpus series, valid charts, numbered pairs, judged messages)
are spliced in where another file writes ``{block}``.  Jobs that run the
recurrent network or train it have no entry: SQL cannot state their result
without re-implementing the network, so they are tested against a NumPy
computation instead.
"""

from __future__ import annotations

import re
from importlib import resources

BLOCKS = ("corpus_series", "corpus_split", "valid_charts", "chart_split", "numbered_features",
          "numbered_labels", "pairs", "usable_pairs", "message_outcomes")
PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def raw_sql(name: str) -> str:
    return resources.files("seriesflow.plans").joinpath("sql", f"{name}.sql").read_text()


def expand(name: str) -> str:
    """The SQL of ``name`` with every ``{block}`` replaced by that block's SQL."""
    text = raw_sql(name)
    return PLACEHOLDER.sub(lambda m: expand(m.group(1)), text)


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    folder = resources.files("seriesflow.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return {n: expand(n) for n in names if n not in BLOCKS}
