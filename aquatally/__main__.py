"""Entry point for ``python -m aquatally`` and for ``spark-submit``."""

from aquatally.cli import main

if __name__ == "__main__":
    main()
