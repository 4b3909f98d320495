"""CLI entry point for ``python -m tallyguard``."""

from tallyguard.cli import main

if __name__ == "__main__":
    main()
