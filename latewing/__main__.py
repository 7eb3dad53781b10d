"""Entry point for ``python -m latewing``."""

from latewing.cli import main

if __name__ == "__main__":
    main()
