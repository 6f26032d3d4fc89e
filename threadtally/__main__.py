"""Entry point for ``python -m threadtally`` and for spark-submit."""

from threadtally.cli import main

if __name__ == "__main__":
    main()
