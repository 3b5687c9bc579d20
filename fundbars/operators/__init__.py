"""Pure ``DataFrame -> DataFrame`` operators of the warehouse.

The ``.sql`` files beside the modules state, in DuckDB's dialect, what some
of the queries return; each is named for the query it computes and reads
the stored tables as views named after them.  Tests run them in DuckDB and
compare with the Spark operators.  Exact decimal rounding follows the
warehouse rules there too: quotients are formed on scaled integers and
rounded half away from zero, floating statistics pass through nine decimals
before the final rounding, and NULL order is always stated.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every ``.sql`` file in this package."""
    out = {}
    for f in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
