"""Entry point for ``python -m leafledger`` and ``spark-submit``."""

from leafledger.cli import main

main()
