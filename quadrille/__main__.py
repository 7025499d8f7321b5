"""CLI entry point for ``python -m quadrille``."""

from quadrille.cli import main

if __name__ == "__main__":
    main()
