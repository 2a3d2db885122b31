"""Command-line entry point: ``python -m kerbline --help``."""

from kerbline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
