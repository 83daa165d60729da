"""Entry point for ``python -m mobility_mart``."""

from mobility_mart.cli import main

main()
