"""CLI entry point for ``python -m sunsieve``."""

from sunsieve.cli import main

if __name__ == "__main__":
    main()
