"""Entry point for ``python -m cohortrank`` and ``spark-submit``."""

from cohortrank.cli import main

if __name__ == "__main__":
    main()
