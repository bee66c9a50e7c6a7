"""Entry point for ``python -m termgrid`` and ``spark-submit``."""

from termgrid.cli import main

if __name__ == "__main__":
    main()
