"""Entry point for ``python -m casewatch`` and for ``spark-submit``."""

from casewatch.cli import main

if __name__ == "__main__":
    main()
