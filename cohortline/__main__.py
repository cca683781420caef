"""CLI entry point for ``python -m cohortline`` and spark-submit."""

from cohortline.cli import main

main()
