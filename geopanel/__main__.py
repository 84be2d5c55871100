"""Entry point for ``spark-submit`` and ``python -m geopanel``."""

from geopanel.cli import main

if __name__ == "__main__":
    main()
