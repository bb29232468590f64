"""CLI entry point for ``python -m wordahead`` and ``spark-submit``."""

from wordahead.cli import main

if __name__ == "__main__":
    main()
