"""Entry point for ``python -m trigraph`` and ``spark-submit``."""

from trigraph.cli import main

if __name__ == "__main__":
    main()
