"""Entry point for ``python -m leaktrace`` and ``spark-submit``."""

from leaktrace.cli import main

if __name__ == "__main__":
    main()
