"""Corpus CLI entry point for ``python -m cohortline.llm`` and spark-submit."""

from cohortline.llm.cli import main

main()
