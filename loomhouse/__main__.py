"""Entry point for `python -m loomhouse` and for spark-submit."""

from loomhouse.cli import main

if __name__ == "__main__":
    main()
