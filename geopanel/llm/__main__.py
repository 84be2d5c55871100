"""``python -m geopanel.llm``: run a corpus query by name."""

from functools import partial

from geopanel import cli
from geopanel.catalog import discover_queries

main = partial(cli.main, queries=discover_queries(["llm"]))

if __name__ == "__main__":
    main()
